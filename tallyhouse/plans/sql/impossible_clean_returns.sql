-- The ways in which clean returns cannot be true.
SELECT return_id, fault, region, province, town, excess
FROM (
    SELECT
        return_id, region, province, town,
        voters - electors AS voters_over_electors,
        electors_m - electors AS male_electors_over_electors,
        voters_m - voters AS male_voters_over_voters,
        -least(*COLUMNS('^(elect|vote).*')) AS negative_count
    FROM clean_returns
)
UNPIVOT (excess FOR fault IN (COLUMNS('_over_|negative')))
WHERE excess > 0
