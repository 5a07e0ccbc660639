-- One row for each of the twelve fields of each return.
SELECT return_id, source_file, column_name, value
FROM town_returns
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (return_id, source_file))))
