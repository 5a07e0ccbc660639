-- Each topic's votes per quarter hour, and its running yes share.
SELECT
    *,
    sum(voters) OVER so_far AS running_voters,
    sum(votes_yes) OVER so_far / nullif(running_voters, 0) AS running_share_yes
FROM (
    SELECT
        topic, time_bucket(INTERVAL 15 MINUTES, sent_at) AS window_start, count(*) AS message_count,
        sum(voters) AS voters, sum(votes_yes) AS votes_yes, sum(votes_no) AS votes_no
    FROM stream_decode_messages
    WHERE sent_at IS NOT NULL
    GROUP BY 1, 2
)
WINDOW so_far AS (PARTITION BY topic ORDER BY window_start)
