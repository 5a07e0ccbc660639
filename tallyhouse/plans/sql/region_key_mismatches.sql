-- The regions that only the returns, or only the registry, name.
SELECT region, 'unknown' AS side, count(*) AS row_count
FROM trimmed_returns ANTI JOIN registry_regions USING (region)
GROUP BY region
UNION ALL
SELECT region, 'missing', 0 FROM registry_regions ANTI JOIN trimmed_returns USING (region)
