-- Every return, typed, with the first rule it fails.
SELECT * EXCLUDE (source_file, guarded) FROM judged_returns
