-- Each data line, typed, with the reason for which the strict rules reject it, if any.
WITH split AS (
    SELECT
        source_file, line_text,
        [regexp_replace(f, '^[\x00- ]+|[\x00- ]+$', '', 'g') FOR f IN split(line_text, ';')] AS f
    FROM return_lines
    WHERE NOT contains(line_text, 'ELETTORI')
), named AS (
    SELECT
        source_file, line_text,
        f[1] AS region, f[2] AS province, f[3] AS town,
        f[4] AS electors, f[5] AS electors_m, f[6] AS voters,
        f[7] AS voters_m, f[8] AS votes_yes, f[9] AS votes_no,
        f[10] AS votes_blank, f[11] AS votes_invalid, f[12] AS votes_contested
    FROM split
), typed AS (
    SELECT
        source_file, line_text, region, town,
        regexp_full_match(electors || electors_m || voters, '[0-9]+') AS all_digits,
        try_cast(regexp_extract(COLUMNS('^(elect|vote).*'), '^[+-]?[0-9]+$') AS BIGINT)::HUGEINT
            AS "\0"
    FROM named
)
SELECT
    *,
    CASE
        WHEN electors + electors_m + voters + voters_m
            + votes_yes + votes_no + votes_blank + votes_invalid + votes_contested IS NULL
            OR NOT all_digits OR contains(region, 'SICLIA') OR town = '' THEN 'format'
        WHEN voters <> votes_yes + votes_no + votes_blank + votes_invalid + votes_contested
            OR 0 IN (voters, voters_m, votes_yes, votes_no) THEN 'rule'
    END AS reason
FROM typed
