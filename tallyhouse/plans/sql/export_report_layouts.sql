-- The lines of the clean report in the three layouts.
WITH printed AS (
    SELECT
        row_number() OVER (ORDER BY region) AS line_no,
        IF(regexp_matches(region, '[,"\r\n]'), '"' || replace(region, '"', '""') || '"', region)
            AS name,
        electors, electors_m, electors_f,
        array_to_string([
            coalesce(printf('%.4f', ratio), '')
            FOR ratio IN [turnout, share_yes, share_no, share_blank, share_invalid, share_contested]
        ], ',') AS ratios
    FROM clean_report
)
SELECT
    unnest(['batch', 'strict']) AS layout, line_no,
    concat_ws(',', name, electors_m, electors_f, electors, ratios) AS line_text
FROM printed
UNION ALL
SELECT 'stream', line_no, concat_ws(',', name, electors, electors_m, electors_f, ratios)
FROM printed
UNION ALL
SELECT 'batch', 0, 'Regione,Elettori Maschi,Elettori Femmine,Elettori Totali,Percentuali votanti,'
    || 'Percentuali voti si,Percentuali voti no,Percentuale schede bianche,'
    || 'Percentuale schede non valide,Percentuale schede contestate'
UNION ALL
SELECT 'stream', 0, 'REGIONE,ELETTORI,ELETTORI_M,ELETTORI_F,%_VOTANTI,%_VOTI_SI,%_VOTI_NO,'
    || '%_SCHEDE_BIANCHE,%_SCHEDE_NON_VALIDE,%_SCHEDE_CONTESTATE'
