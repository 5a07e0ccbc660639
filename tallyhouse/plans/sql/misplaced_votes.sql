-- The clean votes that the fallback takes from elsewhere, by the one region that lists their province.
WITH homes AS (
    SELECT province, any_value(region) AS home_region
    FROM registry_towns
    WHERE region <> '' AND province <> ''
    GROUP BY province
    HAVING count(DISTINCT region) = 1
)
SELECT
    home_region, count(*) AS row_count,
    sum(voters) AS voters, sum(votes_yes) AS votes_yes, sum(votes_no) AS votes_no
FROM clean_returns_table AS r LEFT JOIN homes ON upper(r.province) = homes.province
WHERE region_repaired AND home_region IS DISTINCT FROM 'SICILIA'
GROUP BY home_region
