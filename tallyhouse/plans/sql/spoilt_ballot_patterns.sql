-- The clean returns by the kinds of spoilt ballot that they have.
SELECT
    votes_blank <> 0 AS has_blank,
    votes_invalid <> 0 AS has_invalid,
    votes_contested <> 0 AS has_contested,
    count(*) AS clean_rows, avg(voters) AS mean_voters
FROM clean_returns
GROUP BY ALL
