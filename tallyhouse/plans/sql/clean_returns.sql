-- The typed returns that pass every rule.
SELECT * EXCLUDE (status) FROM classify_returns WHERE status = 'clean'
