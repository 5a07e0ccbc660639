-- The trimmed returns with repaired regions.
SELECT * REPLACE (IF(region IN (SELECT region FROM registry_regions), region, 'SICILIA') AS region)
FROM trimmed_returns
