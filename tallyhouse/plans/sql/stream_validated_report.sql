-- The report per topic over the messages that pass the balance and zero rules.
WITH ruled AS (
    SELECT
        *,
        CASE
            WHEN voters <> votes_yes + votes_no + votes_blank + votes_invalid + votes_contested
                THEN 'unbalanced'
            WHEN 0 IN (voters, voters_m, votes_yes, votes_no) THEN 'zero'
            ELSE 'counted'
        END AS verdict
    FROM stream_decode_messages
)
SELECT
    topic, unbalanced_messages, zero_messages, counted_messages,
    electors_m, electors - electors_m AS electors_f, electors,
    sign(voters) * sign(electors)
        * ((20000 * abs(voters) + abs(electors)) // nullif(2 * abs(electors), 0)) / 1e4 AS turnout,
    sign(COLUMNS('^votes_(.*)')) * sign(voters)
        * ((20000 * abs(COLUMNS('^votes_(.*)')) + abs(voters)) // nullif(2 * abs(voters), 0))
        / 1e4 AS "share_\1"
FROM (
    SELECT
        topic,
        count_if(verdict = 'unbalanced') AS unbalanced_messages,
        count_if(verdict = 'zero') AS zero_messages,
        count_if(verdict = 'counted') AS counted_messages,
        coalesce(sum(COLUMNS('^(elect|vote).*')) FILTER (verdict = 'counted'), 0) AS "\0"
    FROM ruled
    GROUP BY topic
)
