-- The ratios more than three interquartile ranges outside their province's quartiles.
WITH ratios AS (
    SELECT
        return_id, unnest(['turnout', 'share_yes']) AS ratio_name, province,
        unnest([voters / electors, votes_yes / voters]) AS ratio_value
    FROM clean_returns
    WHERE electors > 0
), quartiles AS (
    SELECT
        province, ratio_name,
        quantile_cont(ratio_value, 0.25) AS q1, quantile_cont(ratio_value, 0.75) AS q3
    FROM ratios
    GROUP BY ALL
)
SELECT *
FROM ratios JOIN quartiles USING (province, ratio_name)
WHERE ratio_value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
