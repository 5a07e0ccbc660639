-- The distinct junk tokens of each guarded count.
SELECT column_name, token, count(*) AS cell_count, min(return_id) AS first_return_id
FROM junk_cells
GROUP BY column_name, token
