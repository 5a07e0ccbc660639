-- The lengths of names before and after trimming.
SELECT
    column_name,
    length(coalesce(value, '')) AS raw_length,
    length(regexp_replace(
        coalesce(value, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    )) AS trimmed_length,
    count(*) AS row_count
FROM raw_cells
WHERE column_name IN ('region', 'province', 'town')
GROUP BY ALL
