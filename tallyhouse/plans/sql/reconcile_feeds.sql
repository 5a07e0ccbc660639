-- Each town's latest figures in the files and in the messages.
WITH files AS (
    SELECT DISTINCT ON (region, province, town)
        region, province, town, [*COLUMNS('^(elect|vote).*')] AS filed
    FROM classify_returns
    WHERE town <> '' AND COLUMNS('^(elect|vote).*') IS NOT NULL
    ORDER BY return_id DESC
), messages AS (
    SELECT DISTINCT ON (region, province, town)
        region, province, town, [*COLUMNS('^(elect|vote).*')] AS sent
    FROM stream_decode_messages
    WHERE town <> ''
    ORDER BY sent_at DESC NULLS LAST, msg_offset DESC, topic DESC, partition_no DESC
)
SELECT
    region, province, town,
    CASE
        WHEN sent IS NULL THEN 'file_only'
        WHEN filed IS NULL THEN 'stream_only'
        WHEN filed = sent THEN 'equal'
        ELSE 'differs'
    END AS verdict,
    filed[3] AS file_voters,
    sent[3] AS stream_voters,
    list_sum([(filed[i] <> sent[i])::INTEGER FOR i IN range(1, 10)]) AS differing_counts
FROM files FULL JOIN messages USING (region, province, town)
