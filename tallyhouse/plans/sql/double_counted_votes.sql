-- The votes of the clean returns that are not their town's latest.
WITH superseded AS (
    SELECT *
    FROM clean_returns_table
    WHERE town <> ''
    QUALIFY return_id < max(return_id) OVER (PARTITION BY region, province, town)
)
SELECT
    region, count(DISTINCT (province, town)) AS repeated_towns, count(*) AS superseded_rows,
    sum(voters) AS voters, sum(votes_yes) AS votes_yes, sum(votes_no) AS votes_no
FROM superseded
GROUP BY region
