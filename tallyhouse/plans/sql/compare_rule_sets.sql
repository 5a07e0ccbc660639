-- What each of the four rule sets counts per region.
WITH unpadded AS (
    SELECT
        region, town,
        regexp_replace(COLUMNS('^(elect|vote).*'), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS "\0"
    FROM trimmed_returns
), strictly_typed AS (
    SELECT
        region,
        try_cast(regexp_extract(COLUMNS('^(elect|vote).*'), '^[+-]?[0-9]+$') AS BIGINT)::HUGEINT
            AS "\0"
    FROM unpadded
    WHERE town <> '' AND NOT contains(region, 'SICLIA')
        AND regexp_full_match(COLUMNS(['electors', 'electors_m', 'voters']), '[0-9]+')
), chosen AS (
    SELECT unnest(['batch', 'unrepaired']) AS rule_set, * FROM clean_returns
    UNION ALL BY NAME
    SELECT 'stream' AS rule_set, * FROM classify_returns
    UNION ALL BY NAME
    SELECT 'strict' AS rule_set, * FROM strictly_typed
    WHERE voters = votes_yes + votes_no + votes_blank + votes_invalid + votes_contested
        AND 0 NOT IN (voters, voters_m, votes_yes, votes_no)
)
SELECT
    rule_set,
    IF(
        rule_set IN ('batch', 'stream') AND region NOT IN (SELECT region FROM registry_regions),
        'SICILIA', region
    ) AS region,
    count(*) AS kept_rows,
    sum(COLUMNS('^(electors|voters|votes_yes|votes_no)$')) AS "\0"
FROM chosen
WHERE COLUMNS('^(elect|vote).*') IS NOT NULL
GROUP BY 1, 2
