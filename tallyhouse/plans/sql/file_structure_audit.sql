-- The header and the line shapes of each file.
WITH shaped AS (
    SELECT
        source_file, line_text,
        'DESCREGIONE;DESCPROVINCIA;DESCCOMUNE;ELETTORI;ELETTORI_M;VOTANTI;VOTANTI_M;'
            || 'NUMVOTISI;NUMVOTINO;NUMVOTIBIANCHI;NUMVOTINONVALIDI;NUMVOTICONTESTATI' AS standard,
        len(regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);')) AS fields,
        CASE
            WHEN line_id = min(line_id) OVER (PARTITION BY source_file) THEN 'first'
            WHEN regexp_full_match(line_text, '[\t-\r ]*') THEN 'blank'
            WHEN line_text = standard THEN 'header'
            WHEN fields < 12 THEN 'short'
            WHEN fields > 12 THEN 'long'
            ELSE 'regular'
        END AS shape
    FROM return_lines
)
SELECT
    source_file,
    bool_or(shape = 'first' AND regexp_replace(line_text, '^\x{FEFF}', '') = standard) AS header_ok,
    count(*) AS line_count,
    count_if(shape = 'blank') AS blank_lines,
    count_if(shape = 'header') AS header_copies,
    count_if(shape = 'short') AS short_lines,
    count_if(shape = 'long') AS long_lines,
    count_if(shape = 'regular') AS regular_lines
FROM shaped
GROUP BY source_file
