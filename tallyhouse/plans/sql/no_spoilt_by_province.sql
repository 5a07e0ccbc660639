-- Each province's returns without a spoilt ballot beside its others.
SELECT
    province, count(*) AS clean_rows, count_if(suspect) AS suspect_rows,
    suspect_rows / clean_rows AS suspect_share,
    avg(voters) FILTER (suspect) AS mean_voters_suspect,
    avg(voters) FILTER (NOT suspect) AS mean_voters_other
FROM (
    SELECT *, votes_blank = 0 AND votes_invalid = 0 AND votes_contested = 0 AS suspect
    FROM clean_returns
)
GROUP BY province
