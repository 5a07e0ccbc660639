-- Turnout and male shares of each province's clean returns.
SELECT
    province, count(*) AS clean_rows,
    sum(voters) / nullif(sum(electors), 0) AS turnout,
    sum(voters_m) / nullif(sum(voters), 0) AS male_voter_share,
    sum(electors_m) / nullif(sum(electors), 0) AS male_elector_share
FROM clean_returns
GROUP BY province
