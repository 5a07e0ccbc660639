-- Each message, decoded, with the reason for which it is rejected, if any.
WITH texts AS (
    SELECT *, regexp_replace(try(decode(payload)), '\r?\n$', '') || ',' AS record
    FROM return_messages
), split AS (
    SELECT
        *,
        regexp_full_match(record, '(("(?:[^"]|"")*"|(?:[^",\n][^,\n]*)?),){12}') AS well_formed,
        [
            IF(starts_with(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)
            FOR f IN regexp_extract_all(record, '("(?:[^"]|"")*"|(?:[^",\n][^,\n]*)?),', 1)
        ] AS f
    FROM texts
), named AS (
    SELECT
        * EXCLUDE (f),
        f[1] AS region, f[2] AS province, f[3] AS town,
        f[4] AS electors, f[5] AS electors_m, f[6] AS voters,
        f[7] AS voters_m, f[8] AS votes_yes, f[9] AS votes_no,
        f[10] AS votes_blank, f[11] AS votes_invalid, f[12] AS votes_contested
    FROM split
), typed AS (
    SELECT
        topic, partition_no, msg_offset, sent_at, payload, record, well_formed,
        coalesce(nullif(regexp_replace(
            COLUMNS('^(region|province|town)$'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ), 'nan'), '') AS "\0",
        try_cast(
            regexp_extract(COLUMNS('^(elect|vote).*'), '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1)
            AS BIGINT
        )::HUGEINT AS "\0"
    FROM named
)
SELECT
    * EXCLUDE (record, well_formed),
    CASE
        WHEN (topic, partition_no) NOT IN (SELECT topic, partition_no FROM topic_partitions)
            THEN 'unassigned'
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN record IS NULL THEN 'encoding'
        WHEN NOT well_formed THEN 'field_count'
        WHEN electors + electors_m + voters + voters_m
            + votes_yes + votes_no + votes_blank + votes_invalid + votes_contested IS NULL
            THEN 'not_integer'
    END AS reason
FROM typed
