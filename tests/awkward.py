"""A small edge-case test dataset. All rows, including the corrupted ones, are synthetic."""

import random

from tallyhouse.schema import COUNT_COLUMNS, FILE_HEADER
from tests.support import (
    make_message,
    make_registry_page,
    make_payload,
    make_return,
    as_line,
)

MAX_BIGINT = 2**63 - 1
LONG_NAME = "LUNGO" * 300
EDGE_CASE_CELLS = (
    *(
        None,
        "",
        " ",
        "NaN",
        "nan",
        "NAN",
        "n.d.",
        "+",
        "-",
        "0",
        "00",
        "-0",
        "-5",
        "+8",
        "0008",
    ),
    *(
        " 8",
        "8 ",
        "8\t",
        "\x0b8\x0c",
        "8\x01",
        "\xa08",
        "8.0",
        "8.",
        ".8",
        "1.200",
        "1,5",
        "8e0",
    ),
    *("1_0", "0x8", "８", "٨", "1a2", '"8"', "9" * 25, "0" * 25 + "8", "x" * 2000),
)
EDGE_CASE_NAMES = (
    *(
        None,
        "",
        "   ",
        "\tROMA\xa0",
        "\u3000ROMA\u2003",
        "Roma",
        "ROMA NORD",
        "\u200bROMA",
    ),
    *(
        "\x1fROMA",
        "A, B",
        'IL "BORGO"',
        "A\\B",
        "#UNO",
        "nan",
        "CITTÀ",
        "CITTA\u0300",
        "città",
    ),
    *("ELETTORI ALTI", "🗳URNA", "🗳URNE", LONG_NAME, LONG_NAME + "X", LONG_NAME[1:]),
    *("AAB", "AB", "AAAB", "ABB", "A", "B", "BA"),
)
EDGE_CASE_REGIONS = (
    None,
    "",
    "SICLIA",
    "LA SICLIA",
    "Nord",
    "NORD\t",
    "NORDD",
    "VALLE D'AOSTA",
    "A B",
)


def make_returns():
    rng = random.Random(7)
    rows = [_make_valid_return(rng, index) for index in range(150)]
    rows += [
        make_return(**{column: cell})
        for cell in EDGE_CASE_CELLS
        for column in rng.sample(COUNT_COLUMNS, 4)
    ]
    rows += [make_return(town=name, source_file="b.csv") for name in EDGE_CASE_NAMES]
    rows += [make_return(region=region, province=None) for region in EDGE_CASE_REGIONS]
    rows += [
        make_return(region='EST, "LONTANO"', province="ALTA", source_file="c d%.csv")
    ] * 3
    rows += [make_return(town="COPIA")] * 120
    rows += [
        make_return(counts, town=f"CASO {index}")
        for index, counts in enumerate(
            [
                (None, None, None, None, 250, 341, 5, 5, 0),
                (None,) * 9,
                (300, 150, 0, 0, 0, 0, 0, 0, 0),
                ("300x", 150, "x", 0, 0, 0, 7, 0, 0),
                ("x", "x", "x", 5, -9, 2, 0, 0, 0),
                ("9x", 4, 4, -4, 3, -3, 0, 0, 0),
                (400, 200, 0, 150, 120, 170, 5, 5, 0),
                (200, 100, 160, 80, 70, 81, 5, 1, 3),
                (800, 400, 800, 400, 57, 743, 0, 0, 0),
                (200, 100, 160, 80, 70, 99, -5, -1, -3),
                (40_000, 100, 20_000, 80, 1, 19_996, 3, 0, 0),
                (100, 150, 160, 170, 70, 90, 0, 0, 0),
                (10**15, 10**14, 5 * 10**14, 10**14, 2 * 10**14, 3 * 10**14, 0, 0, 0),
                (900, 440, 650, 9, 300, 900_001, 5, 5, 16),
                (900, 440, 650, 10, 300, 900_000, 5, 5, 15),
                (MAX_BIGINT, 1, 650, None, MAX_BIGINT, MAX_BIGINT, 0, 0, 0),
                *(
                    (900, 440, voters, 300, None, "?", 0, 0, 0)
                    for voters in (1, 400, 700, 10**9)
                ),
            ]
        )
    ]
    for province, electors in (("SENZA", None), ("ZERO", 0)):
        rows += [
            make_return(province=province, electors=electors),
            make_return(province=province, electors=electors, voters_m=0),
            make_return(
                province=province, electors="10x00", votes_yes=None, votes_no=None
            ),
            make_return((300, 150, 0, 0, 0, 0, 0, 0, 0), province=province),
        ]
    rows += [
        make_return(
            region="ISOLA", province="SOLA", electors="1x000", source_file="e.csv"
        )
    ]
    rng.shuffle(rows)
    rows_with_ids = [
        {"return_id": 3 * index - 50, **row} for index, row in enumerate(rows)
    ]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _make_valid_return(rng, index):
    electors = rng.randint(100, 3000)
    voters = int(electors * rng.uniform(0.6, 0.8))
    blank = rng.randint(0, voters // 300)
    yes = int(voters * rng.uniform(0.3, 0.6))
    return make_return(
        (
            electors,
            electors // 2,
            voters,
            voters // 2,
            yes,
            voters - yes - blank,
            blank,
            0,
            0,
        ),
        region=rng.choice(["NORD  ", "SUD"]),
        province=rng.choice(["ALTA", "BASSA ", "Bassa"]),
        town=f"PAESE {index % 120}",
        source_file=rng.choice(["a.csv", "b.csv", "clean.csv"]),
    )


def lines():
    valid_line = as_line(make_return())
    edge_case_lines = [
        *(
            "",
            " \t",
            FILE_HEADER,
            FILE_HEADER.lower(),
            "-- fine --",
            "#",
            ";" * 11,
            ";" * 12,
        ),
        *(
            valid_line + ";",
            valid_line + ";extra;more",
            valid_line.rpartition(";")[0],
            valid_line.replace(";", ","),
        ),
        *(
            as_line(make_return(town=town))
            for town in ('"A;B"', '"IL ""B;"""', '""', ' "A;B"', '"A\\"')
        ),
        as_line(make_return(region='"NORD"', voters='"700"')),
    ]
    lines_by_file = {
        "a.csv": [FILE_HEADER, *map(as_line, make_returns()), *edge_case_lines],
        "bom.csv": ["\ufeff" + FILE_HEADER, valid_line, "\ufeff" + FILE_HEADER],
        "no header.csv": [valid_line, valid_line],
        "starts=blank.csv": ["", FILE_HEADER, valid_line],
        "only_header.csv": [FILE_HEADER],
    }
    rows = [
        (name, text)
        for name, file_lines in lines_by_file.items()
        for text in file_lines
    ]
    return [(2 * index, *row) for index, row in enumerate(rows)][::-1]


def messages():
    rng = random.Random(11)
    valid = make_payload()
    payloads = [(as_line(row, ",", "nan") + "\n").encode() for row in make_returns()]
    payloads += [
        *(
            None,
            b"",
            b"\n",
            valid[:-1],
            valid[:30],
            valid + b"\n",
            valid * 2,
            valid[:-1] + b"\r\n",
        ),
        *(
            valid[:-1] + b",\n",
            b"\xff" + valid,
            b"\xed\xa0\x80" + valid,
            b"\xc0\x80" + valid,
        ),
        *(make_payload(town=town) for town in ('"A, B"', '"A\nB"', '"A ""B"""')),
        *(make_payload(town=town) for town in ('"A', '"A"B', '""', " nan ")),
        *(make_payload(votes_contested=cell) for cell in ('"2"', '"2\n"', '""')),
    ]
    sent_times = (None, "21:00:00", "21:14:59.999", "21:15:00", "22:07:00", "23:59:59")
    topic_partitions = (("NORD", 0), ("NORD", 0), ("NORD", 1), ("SUD", 0))
    rows = [
        make_message(
            5 * index, payload, *rng.choice(topic_partitions), rng.choice(sent_times)
        )
        for index, payload in enumerate(payloads)
    ]
    rows += [
        make_message(1, valid, "SICLIA"),
        make_message(1, None, "NORD", 99),
        make_message(1, b"junk", "GUASTA"),
        make_message(1, make_payload(voters=1), "SBILANCIATA"),
    ]
    rng.shuffle(rows)
    return rows


def make_registry_pages():
    edge_case_towns = ("Roma", "Città", "Aab", "B", "🗳urna", LONG_NAME)
    valid_page = make_registry_page(
        *((index, f"Paese {index}", "Alta", "Nord") for index in range(0, 120, 2)),
        *((200, town, "Alta", "nord") for town in edge_case_towns),
        *(
            (201, "Roma", "Alta", "Nord"),
            (None, "Ignoto", None, None),
            (202, None, "Alta", "Sud"),
        ),
        *((203, "", "Alta", "A B"), (204, " Borgo", "Alta ", 'Est, "Lontano"')),
        *(
            (205, "Faro", "Sola", "Isola"),
            (206, "Muto", "Muta", "Ovest "),
            (207, "Scarno"),
        ),
    )
    page_to_corrupt = make_registry_page((300, "Nascosto", "Alta", "Nascosta"))
    bodies = [
        *(
            valid_page,
            valid_page,
            valid_page.replace(", ", ",\n", 1) + "\n",
            make_registry_page(),
            None,
            "",
            "null",
            "[]",
        ),
        *(
            page_to_corrupt[:-1],
            page_to_corrupt + "x",
            page_to_corrupt + page_to_corrupt,
            f"[{page_to_corrupt}]",
            page_to_corrupt.replace('"', "'"),
        ),
        *("<html>502</html>", '{"success": false}', '{"result": {"records": null}}'),
    ]
    return [(index // 2, body) for index, body in enumerate(bodies)]


def make_tables():
    topics = ("NORD", "NORD", "SUD", "GUASTA", "SBILANCIATA", "MUTA")
    multiline_returns = [
        make_return(return_id=10**12, town="A\nB", votes_contested="2\n"),
        make_return(return_id=10**12 + 1, town='"A\rB', voters="700\n"),
    ]
    return {
        "town_returns": make_returns() + multiline_returns,
        "return_lines": lines(),
        "return_messages": messages(),
        "topic_partitions": [
            (topic, partition) for topic in topics for partition in range(3)
        ],
        "registry_pages": make_registry_pages(),
    }
