-- The errors of estimating each clean return from the others of its province.
WITH ratios AS (
    SELECT
        *,
        sum(voters) OVER rest / nullif(sum(electors) OVER rest, 0) AS turnout,
        sum(voters_m) OVER rest / nullif(sum(voters) OVER rest, 0) AS male_voter_share,
        sum(electors_m) OVER rest / nullif(sum(electors) OVER rest, 0) AS male_elector_share
    FROM clean_returns
    WINDOW rest AS (
        PARTITION BY province
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
), errors AS (
    SELECT
        province,
        trunc(r.voters / turnout)::HUGEINT - r.electors AS electors,
        trunc(r.electors * male_elector_share)::HUGEINT - r.electors_m AS electors_m,
        trunc(r.electors * turnout)::HUGEINT - r.voters AS voters,
        trunc(r.voters * male_voter_share)::HUGEINT - r.voters_m AS voters_m
    FROM ratios AS r
)
SELECT
    province, column_name,
    count(*) AS rows_tested, sum(miss) AS total_error, avg(abs(miss)) AS mean_abs_error
FROM errors
UNPIVOT (miss FOR column_name IN (electors, electors_m, voters, voters_m))
GROUP BY province, column_name
