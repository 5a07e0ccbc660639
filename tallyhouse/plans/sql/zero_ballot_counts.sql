-- How many clean returns lack each kind of spoilt ballot.
SELECT
    count(*) AS clean_rows,
    count(*) FILTER (votes_blank = 0) AS zero_blank,
    count(*) FILTER (votes_invalid = 0) AS zero_invalid,
    count(*) FILTER (votes_contested = 0) AS zero_contested,
    count(*) FILTER (votes_blank = 0 AND votes_invalid = 0 AND votes_contested = 0) AS zero_all
FROM clean_returns
