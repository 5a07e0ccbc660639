-- Each junk cell and how widespread its token is.
SELECT
    return_id, column_name, token,
    count(*) OVER (PARTITION BY token) AS token_cells,
    count(DISTINCT source_file) OVER (PARTITION BY token) AS token_files
FROM junk_cells
