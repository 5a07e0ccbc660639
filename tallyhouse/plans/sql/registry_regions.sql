-- The official regions.
SELECT region, sum(records) AS record_count
FROM (
    SELECT region, 1 AS records FROM registry_records WHERE region IS NOT NULL
    UNION ALL
    SELECT 'VALLE D''AOSTA', 0
)
GROUP BY region
