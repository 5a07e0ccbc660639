"""Synthetic input data covering every validation and recovery rule, with precomputed expected results."""

from tallyhouse.schema import FILE_HEADER
from tests.support import make_registry_page

LINES = [
    "ABRUZZO   ;TERAMO   ;T01   ;1000;480;700;450;300;380;10;8;2",
    "ABRUZZO;TERAMO;T02;3000;1520;2300;1425;900;1370;20;10;0",
    "ABRUZZO;CHIETI;   ;500;240;400;200;150;240;5;5;0",
    "SICILIA;PALERMO;T04;2000;950;1200;600;350;830;10;10;0",
    "SICLIA;PALERMO;T05;1000;490;600;310;180;410;5;5;0",
    "VALLE D'AOSTA;AOSTA;T06;200;100;160;80;70;84;5;1;0",
    "TRENTINO-ALTO ADIGE;TRENTO;T07;800;400;600;300;280;320;0;0;0",
    "UMBRIA;PERUGIA;T08;1500;720;1100;550;500;580;10;10;0",
    "UMBRIA;PERUGIA;T09;900;440;650;330;300;999999;5;5;0",
    "ABRUZZO;TERAMO;T10;12a00;580;900;450;400;480;10;10;0",
    "ABRUZZO;TERAMO;T11;;;601;300;250;341;5;5;0",
    "ABRUZZO;TERAMO;T12;700;34o0;xx;260;200;310;5;5;0",
    "ABRUZZO;TERAMO;T13;1000;500;600;0;250;340;5;5;0",
    "ABRUZZO;TERAMO;T14;300;150;0;0;0;0;0;0;0",
    "ABRUZZO;TERAMO;T15;100;50;60;30;0;60;0;0;0",
    "ABRUZZO;TERAMO;T16;400;200;0;150;120;170;5;5;0",
    "ABRUZZO;TERAMO;T17;-500;250;390;190;170;200;5;5;0",
]
REGIONS = ("Abruzzo", "Sicilia", "Sicilia", "Umbria", "Trentino-Alto Adige", "Molise")

RECOVERED = {
    "T10": (1200, 580, 900, 450, 400, 480, 10, 10, 0),
    "T11": (801, 400, 601, 300, 250, 341, 5, 5, 0),
    "T12": (700, 340, 520, 260, 200, 310, 5, 5, 0),
    "T13": (1000, 500, 600, 375, 250, 340, 5, 5, 0),
    "T15": (100, 50, 60, 30, 0, 60, 0, 0, 0),
    "T17": (500, 250, 390, 190, 170, 200, 5, 5, 0),
}

BATCH_HEADER = (
    "Regione,Elettori Maschi,Elettori Femmine,Elettori Totali,Percentuali votanti,"
    "Percentuali voti si,Percentuali voti no,Percentuale schede bianche,"
    "Percentuale schede non valide,Percentuale schede contestate"
)
CLEAN_REPORT = [
    "ABRUZZO,2240,2260,4500,0.7556,0.3971,0.5853,0.0103,0.0068,0.0006",
    "SICILIA,1440,1560,3000,0.6000,0.2944,0.6889,0.0083,0.0083,0.0000",
    "TRENTINO-ALTO ADIGE,400,400,800,0.7500,0.4667,0.5333,0.0000,0.0000,0.0000",
    "UMBRIA,720,780,1500,0.7333,0.4545,0.5273,0.0091,0.0091,0.0000",
    "VALLE D'AOSTA,100,100,200,0.8000,0.4375,0.5250,0.0313,0.0063,0.0000",
]
RECOVERED_REPORT = [
    "ABRUZZO,4360,4441,8801,0.7353,0.4049,0.5750,0.0100,0.0082,0.0003",
    *CLEAN_REPORT[1:],
]
STRICT_REPORT = [
    "ABRUZZO,2000,2000,4000,0.7500,0.4000,0.5833,0.0100,0.0060,0.0007",
    "SICILIA,950,1050,2000,0.6000,0.2917,0.6917,0.0083,0.0083,0.0000",
    *CLEAN_REPORT[2:],
]
STREAM_REPORT = [
    "REGIONE,ELETTORI,ELETTORI_M,ELETTORI_F,%_VOTANTI,%_VOTI_SI,%_VOTI_NO,"
    "%_SCHEDE_BIANCHE,%_SCHEDE_NON_VALIDE,%_SCHEDE_CONTESTATE",
    "ABRUZZO,5800,3390,2410,0.7672,0.4247,0.6202,0.0112,0.0085,0.0004",
    "SICILIA,3000,1440,1560,0.6000,0.2944,0.6889,0.0083,0.0083,0.0000",
    "TRENTINO-ALTO_ADIGE,800,400,400,0.7500,0.4667,0.5333,0.0000,0.0000,0.0000",
    "UMBRIA,2400,1160,1240,0.7292,0.4571,571.7594,0.0086,0.0086,0.0000",
    "VALLE_DAOSTA,200,100,100,0.8000,0.4375,0.5250,0.0313,0.0063,0.0000",
]


def write_delivery(path, lines=LINES, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_end for line in [FILE_HEADER, *lines]).encode()
    )
    return str(path)


def write_registry(path):
    page = make_registry_page(
        *((index, "Borgo", "Alta", region) for index, region in enumerate(REGIONS))
    )
    path.write_text(page.replace("}, ", "},\n"))
    return str(path)
