-- One row for each count that is an integer.
SELECT return_id, region, status, column_name, value
FROM classify_returns
UNPIVOT (value FOR column_name IN (COLUMNS('^(elect|vote).*')))
