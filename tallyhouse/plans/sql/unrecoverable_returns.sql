-- The returns that are neither clean nor repaired.
SELECT return_id, region, province, town, status, outcome AS reason
FROM recovery_attempts
WHERE input = 'all' AND outcome <> 'recovered'
UNION ALL
SELECT return_id, region, province, town, status, 'not_candidate'
FROM classify_returns
WHERE status IN ('incomplete', 'unbalanced')
