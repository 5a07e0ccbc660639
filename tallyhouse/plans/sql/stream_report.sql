-- The report per topic over the returns whose nine counts are integers.
WITH published AS (
    SELECT
        topic, c.*,
        electors + electors_m + voters + voters_m
            + votes_yes + votes_no + votes_blank + votes_invalid + votes_contested IS NOT NULL
            AS readable
    FROM classify_returns AS c JOIN publish_returns USING (return_id)
)
SELECT
    topic,
    electors, electors_m, electors - electors_m AS electors_f,
    sign(voters) * sign(electors)
        * ((20000 * abs(voters) + abs(electors)) // nullif(2 * abs(electors), 0)) / 1e4 AS turnout,
    sign(COLUMNS('^votes_(.*)')) * sign(voters)
        * ((20000 * abs(COLUMNS('^votes_(.*)')) + abs(voters)) // nullif(2 * abs(voters), 0))
        / 1e4 AS "share_\1"
FROM (
    SELECT topic, coalesce(sum(COLUMNS('^(elect|vote).*')) FILTER (readable), 0) AS "\0"
    FROM published
    GROUP BY topic
)
