-- Both reports without region repair, gate or rounding.
SELECT
    report, region, electors_m, electors - electors_m AS electors_f, electors,
    voters / nullif(electors, 0) AS turnout,
    COLUMNS('^votes_(.*)') / nullif(voters, 0) AS "share_\1"
FROM (
    SELECT report, region, sum(COLUMNS('^(elect|vote).*')) AS "\0"
    FROM (SELECT *, unnest(['clean', 'recovered']) AS report FROM counted_returns)
    WHERE is_clean OR report = 'recovered'
    GROUP BY 1, 2
)
