-- The registered towns.
SELECT
    coalesce(region, '') AS region, coalesce(province, '') AS province, town,
    min(id) AS registry_id, count(DISTINCT id) AS id_count
FROM registry_records
WHERE town <> ''
GROUP BY 1, 2, 3
