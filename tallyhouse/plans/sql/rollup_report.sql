-- The clean report per province, per region and for the country.
SELECT
    CASE WHEN region IS NULL THEN 'country' WHEN province IS NULL THEN 'region' ELSE 'province' END
        AS area_level,
    region, province, clean_rows,
    electors_m, electors - electors_m AS electors_f, electors,
    sign(voters) * sign(electors)
        * ((20000 * abs(voters) + abs(electors)) // nullif(2 * abs(electors), 0)) / 1e4 AS turnout,
    sign(COLUMNS('^votes_(.*)')) * sign(voters)
        * ((20000 * abs(COLUMNS('^votes_(.*)')) + abs(voters)) // nullif(2 * abs(voters), 0))
        / 1e4 AS "share_\1"
FROM (
    SELECT region, province, count(*) AS clean_rows, sum(COLUMNS('^(elect|vote).*')) AS "\0"
    FROM clean_returns_table
    GROUP BY ROLLUP (region, province)
)
WHERE clean_rows > 0
