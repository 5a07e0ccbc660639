-- The provinces of each region in order of first appearance.
SELECT
    region, count(*) AS province_count,
    string_agg(province, '|' ORDER BY partition_no) AS provinces,
    province_count <= 15 AS fits_topic
FROM partition_routes
GROUP BY region
