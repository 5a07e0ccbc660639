-- The returns that lack a guarded count.
SELECT *
FROM (
    SELECT
        return_id, region, province, town,
        coalesce(COLUMNS('^(electors|electors_m|voters)$'), '') IN ('', 'NaN', 'nan')
            AS "\0_missing"
    FROM trimmed_returns
)
WHERE electors_missing OR electors_m_missing OR voters_missing
