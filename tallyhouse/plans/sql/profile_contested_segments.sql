-- Statistics of the clean returns with and without contested ballots.
WITH segmented AS (
    SELECT IF(votes_contested = 0, 'uncontested', 'contested') AS segment, column_name, value
    FROM clean_returns JOIN integer_cells USING (return_id)
)
SELECT
    segment, column_name,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value,
    quantile_cont(value::DOUBLE, 0.25) AS q1,
    quantile_cont(value::DOUBLE, 0.5) AS median,
    quantile_cont(value::DOUBLE, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT unnest(['contested', 'uncontested']) AS segment, column_name FROM count_names)
LEFT JOIN segmented USING (segment, column_name)
GROUP BY segment, column_name
