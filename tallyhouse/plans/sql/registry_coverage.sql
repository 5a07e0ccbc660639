-- Each province's registered towns against its reported ones.
WITH registered AS (
    SELECT DISTINCT province, town, true AS listed FROM registry_towns
), reported AS (
    SELECT upper(province) AS province, upper(town) AS town, bool_or(status = 'clean') AS is_clean
    FROM classify_returns
    WHERE town <> ''
    GROUP BY 1, 2
)
SELECT
    province,
    count(listed) AS registered_towns,
    count(is_clean) FILTER (listed) AS reported_towns,
    count(listed) FILTER (is_clean) AS clean_towns,
    count(*) - registered_towns AS unregistered_towns,
    clean_towns / nullif(registered_towns, 0) AS coverage
FROM registered FULL JOIN reported USING (province, town)
GROUP BY province
