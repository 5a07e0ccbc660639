-- The clean and the repaired returns.
SELECT *, true AS is_clean FROM clean_returns
UNION ALL
SELECT *, false FROM recover_returns
