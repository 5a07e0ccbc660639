-- The returns at positions 200 to 219.
SELECT row_number() OVER (ORDER BY return_id) - 1 AS row_position, * EXCLUDE (source_file)
FROM town_returns
QUALIFY row_position BETWEEN 200 AND 219
