-- Each region before and after recovery.
SELECT
    IF(region IN (SELECT region FROM registry_regions), region, 'SICILIA') AS region,
    count_if(is_clean) AS clean_rows,
    count_if(NOT is_clean) AS recovered_rows,
    sum(IF(is_clean, 0, electors)) AS added_electors,
    sum(IF(is_clean, 0, voters)) AS added_voters,
    sum(voters) FILTER (is_clean) / nullif(sum(electors) FILTER (is_clean), 0) AS turnout_before,
    sum(voters) / nullif(sum(electors), 0) AS turnout_after,
    sum(votes_yes) FILTER (is_clean) / sum(voters) FILTER (is_clean) AS share_yes_before,
    sum(votes_yes) / nullif(sum(voters), 0) AS share_yes_after,
    sign(sum(IF(is_clean, votes_yes - votes_no, 0))) <> sign(sum(votes_yes - votes_no))
        AS winner_changed
FROM counted_returns
GROUP BY 1
