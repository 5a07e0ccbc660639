-- Each count in 200 stretches of equally many returns.
WITH numbered AS (
    SELECT
        return_id,
        (row_number() OVER (ORDER BY return_id) - 1) * 200 // count(*) OVER () AS stretch
    FROM town_returns
), placed AS (
    SELECT return_id, min(return_id) OVER (PARTITION BY stretch) AS from_return_id
    FROM numbered
)
SELECT
    column_name, from_return_id,
    count(*) AS value_count, min(value) AS min_value, avg(value) AS mean, max(value) AS max_value
FROM integer_cells JOIN placed USING (return_id)
GROUP BY 1, 2
