-- Statistics of each count after each cleaning step.
WITH staged AS (
    SELECT 'typed' AS stage, * FROM integer_cells WHERE status NOT IN ('dirty', 'incomplete')
    UNION ALL
    SELECT 'balanced', * FROM integer_cells WHERE status IN ('zero', 'clean')
    UNION ALL
    SELECT 'clean', * FROM integer_cells WHERE status = 'clean'
)
SELECT
    stage, column_name,
    count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value,
    quantile_cont(value::DOUBLE, 0.25) AS q1,
    quantile_cont(value::DOUBLE, 0.5) AS median,
    quantile_cont(value::DOUBLE, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT unnest(['typed', 'balanced', 'clean']) AS stage, column_name FROM count_names)
LEFT JOIN staged USING (stage, column_name)
GROUP BY stage, column_name
