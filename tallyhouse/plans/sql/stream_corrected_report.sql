-- The report per topic over each town's last message and all nameless ones.
WITH counted AS (
    SELECT *
    FROM stream_decode_messages
    QUALIFY town = '' OR msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_no, town)
)
SELECT
    topic, counted_messages,
    electors_m, electors - electors_m AS electors_f, electors,
    sign(voters) * sign(electors)
        * ((20000 * abs(voters) + abs(electors)) // nullif(2 * abs(electors), 0)) / 1e4 AS turnout,
    sign(COLUMNS('^votes_(.*)')) * sign(voters)
        * ((20000 * abs(COLUMNS('^votes_(.*)')) + abs(voters)) // nullif(2 * abs(voters), 0))
        / 1e4 AS "share_\1"
FROM (
    SELECT topic, count(*) AS counted_messages, sum(COLUMNS('^(elect|vote).*')) AS "\0"
    FROM counted
    GROUP BY topic
)
