-- The accepted messages as typed returns.
SELECT * EXCLUDE (payload, reason) FROM judged_messages WHERE reason IS NULL
