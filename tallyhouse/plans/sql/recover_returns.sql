-- The repaired returns.
SELECT return_id, region, province, town, COLUMNS('^(elect|vote).*')
FROM recovery_attempts
WHERE input = 'all' AND outcome = 'recovered'
