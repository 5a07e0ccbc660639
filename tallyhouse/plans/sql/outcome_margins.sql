-- The lead among trusted returns against the votes of the doubtful ones.
WITH weighed AS (
    SELECT
        IF(region IN (SELECT region FROM registry_regions), region, 'SICILIA') AS region,
        status <> 'clean' OR votes_no > 900000 OR voters_m < 10 OR votes_contested > 15 AS doubtful,
        CASE WHEN voters > 0 THEN voters WHEN electors > 0 THEN electors END AS stake,
        votes_yes - votes_no AS lead
    FROM classify_returns
)
SELECT
    IF(grouping(region) = 1, 'country', 'region') AS area_level, region,
    count(*) FILTER (NOT doubtful) AS trusted_rows,
    count(*) FILTER (doubtful) AS doubtful_rows,
    count(*) FILTER (doubtful AND stake IS NULL) AS unknown_stakes,
    coalesce(sum(lead) FILTER (NOT doubtful), 0) AS margin,
    coalesce(sum(stake) FILTER (doubtful), 0) AS votes_at_stake,
    CASE sign(margin) WHEN 1 THEN 'yes' WHEN -1 THEN 'no' ELSE 'tie' END AS leader,
    abs(margin) > votes_at_stake AS lead_exceeds_stake
FROM weighed
GROUP BY ROLLUP (region)
