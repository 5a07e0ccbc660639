-- The sums and the reading position of each assigned partition.
SELECT *, electors - electors_m AS electors_f
FROM (
    SELECT
        topic, partition_no,
        count(msg_offset) AS message_count,
        count(msg_offset) FILTER (reason IS NULL) AS accepted_count,
        max(msg_offset) AS last_offset,
        coalesce(sum(COLUMNS('^(elect|vote).*')) FILTER (reason IS NULL), 0) AS "\0"
    FROM (SELECT DISTINCT * FROM topic_partitions)
    LEFT JOIN judged_messages USING (topic, partition_no)
    GROUP BY topic, partition_no
)
