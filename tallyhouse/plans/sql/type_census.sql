-- The missing, all-digit and other cells of each count.
SELECT
    column_name,
    count(return_id) FILTER (coalesce(value, '') IN ('', 'NaN', 'nan')) AS missing_cells,
    count(return_id) FILTER (regexp_full_match(value, '[0-9]+')) AS digit_cells,
    count(return_id) - missing_cells - digit_cells AS other_cells
FROM count_names LEFT JOIN raw_cells USING (column_name)
GROUP BY column_name
