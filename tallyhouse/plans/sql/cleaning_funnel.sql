-- The rows that each rule rejects, and those left after it.
WITH counted AS (
    SELECT
        rule, step, count(return_id) AS rejected_rows, (SELECT count(*) FROM town_returns) AS total
    FROM (VALUES ('dirty', 1), ('incomplete', 2), ('unbalanced', 3), ('zero', 4)) AS r(rule, step)
    LEFT JOIN classify_returns ON status = rule
    GROUP BY rule, step
)
SELECT
    rule, step, rejected_rows,
    total - sum(rejected_rows) OVER (ORDER BY step) AS remaining_rows,
    (total - remaining_rows) / nullif(total, 0) AS loss_ratio
FROM counted
