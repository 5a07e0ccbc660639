-- How the well-formed returns do under the balance rule.
SELECT
    count(*) AS checked,
    count(*) FILTER (status <> 'unbalanced') AS passed,
    checked - passed AS failed,
    failed = 0 AS all_pass
FROM classify_returns
WHERE status NOT IN ('dirty', 'incomplete')
