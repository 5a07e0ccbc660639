-- The returns with trimmed names and raw counts.
SELECT
    return_id, source_file,
    regexp_replace(
        coalesce(COLUMNS('^(region|province|town)$'), ''),
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    ) AS "\0",
    COLUMNS('^(elect|vote).*')
FROM town_returns
