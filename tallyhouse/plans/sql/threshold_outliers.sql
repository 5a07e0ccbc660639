-- The counts beyond their fixed bounds.
SELECT return_id, column_name, region, province, town, cell_value
FROM classify_returns
UNPIVOT (cell_value FOR column_name IN (votes_no, voters_m, votes_contested))
WHERE column_name = 'votes_no' AND cell_value > 900000
    OR column_name = 'voters_m' AND cell_value < 10
    OR column_name = 'votes_contested' AND cell_value > 15
