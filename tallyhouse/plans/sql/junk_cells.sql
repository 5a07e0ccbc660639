-- The guarded cells that are not all digits.
SELECT return_id, source_file, column_name, value AS token
FROM raw_cells
WHERE column_name IN ('electors', 'electors_m', 'voters')
    AND NOT regexp_full_match(coalesce(value, ''), '[0-9]+')
