-- The ungated report over clean and repaired returns.
SELECT
    region, clean_rows, recovered_rows,
    electors_m, electors - electors_m AS electors_f, electors,
    sign(voters) * sign(electors)
        * ((20000 * abs(voters) + abs(electors)) // nullif(2 * abs(electors), 0)) / 1e4 AS turnout,
    sign(COLUMNS('^votes_(.*)')) * sign(voters)
        * ((20000 * abs(COLUMNS('^votes_(.*)')) + abs(voters)) // nullif(2 * abs(voters), 0))
        / 1e4 AS "share_\1"
FROM (
    SELECT
        IF(region IN (SELECT region FROM registry_regions), region, 'SICILIA') AS region,
        count_if(is_clean) AS clean_rows, count_if(NOT is_clean) AS recovered_rows,
        sum(COLUMNS('^(elect|vote).*')) AS "\0"
    FROM counted_returns
    GROUP BY 1
)
