-- The type of each field in each file.
WITH kinds AS (
    SELECT
        source_file, column_name,
        coalesce(value, '') NOT IN ('', 'NaN', 'nan') AS present,
        try_cast(regexp_extract(value, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS BIGINT)
            IS NOT NULL AS is_integer,
        regexp_full_match(value, '[\t-\r ]*[+-]?[0-9]+(\.[0-9]+)?[\t-\r ]*') AS is_decimal
    FROM raw_cells
)
SELECT
    source_file, column_name,
    CASE
        WHEN NOT bool_or(present) THEN 'empty'
        WHEN bool_and(is_integer) FILTER (present) THEN 'integer'
        WHEN bool_and(is_decimal) FILTER (present) THEN 'decimal'
        ELSE 'text'
    END AS inferred_type,
    count(*) AS row_count,
    count_if(present) AS present_count
FROM kinds
GROUP BY source_file, column_name
