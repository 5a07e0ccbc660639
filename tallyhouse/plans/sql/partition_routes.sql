-- The topic and partition of each province.
SELECT
    region, province,
    replace(replace(region, ' ', '_'), '''', '') AS topic,
    row_number() OVER (PARTITION BY region ORDER BY min(return_id)) - 1 AS partition_no,
    count(*) AS row_count
FROM routed_returns
GROUP BY region, province
