-- Statistics of each count.
SELECT
    column_name,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value,
    quantile_cont(value::DOUBLE, 0.25) AS q1,
    quantile_cont(value::DOUBLE, 0.5) AS median,
    quantile_cont(value::DOUBLE, 0.75) AS q3,
    max(value) AS max_value
FROM count_names LEFT JOIN integer_cells USING (column_name)
GROUP BY column_name
