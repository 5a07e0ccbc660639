-- The reports of each delivered file.
SELECT substr(input, 6) AS source_file, * EXCLUDE (input) FROM gated_reports WHERE input <> 'all'
