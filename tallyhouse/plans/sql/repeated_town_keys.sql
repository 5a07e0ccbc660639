-- The towns with several returns.
SELECT
    region, province, town, count(*) AS row_count,
    count(DISTINCT [*COLUMNS('^(elect|vote).*')]) AS version_count,
    min(return_id) AS first_return_id, max(return_id) AS last_return_id
FROM trimmed_returns
WHERE town <> ''
GROUP BY region, province, town
HAVING row_count > 1
