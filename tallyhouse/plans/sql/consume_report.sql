-- The report per assigned topic.
SELECT
    topic,
    electors, electors_m, electors - electors_m AS electors_f,
    sign(voters) * sign(electors)
        * ((20000 * abs(voters) + abs(electors)) // nullif(2 * abs(electors), 0)) / 1e4 AS turnout,
    sign(COLUMNS('^votes_(.*)')) * sign(voters)
        * ((20000 * abs(COLUMNS('^votes_(.*)')) + abs(voters)) // nullif(2 * abs(voters), 0))
        / 1e4 AS "share_\1"
FROM (SELECT topic, sum(COLUMNS('^(elect|vote).*')) AS "\0" FROM stream_partition_totals GROUP BY 1)
