-- The rejected returns as they came.
SELECT town_returns.*, status, status IN ('dirty', 'zero') AS recovery_candidate
FROM town_returns JOIN classify_returns USING (return_id)
WHERE status <> 'clean'
