-- Each field's filled cells, distinct values and most frequent value.
WITH frequencies AS (
    SELECT column_name, value, count(*) AS cells FROM raw_cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(cells), 0) AS value_count,
    count(value) AS distinct_count,
    first(value ORDER BY cells DESC, value) AS top_value,
    coalesce(max(cells), 0) AS top_count
FROM (SELECT * FROM count_names UNION ALL VALUES ('region'), ('province'), ('town'))
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
