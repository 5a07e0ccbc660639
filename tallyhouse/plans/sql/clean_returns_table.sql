-- The clean returns with repaired regions.
SELECT
    * REPLACE (IF(region IN (SELECT region FROM registry_regions), region, 'SICILIA') AS region),
    electors - electors_m AS electors_f,
    region NOT IN (SELECT region FROM registry_regions) AS region_repaired
FROM clean_returns
