-- The cells that recovery changed.
WITH final_cells AS (
    SELECT return_id, step1, step2, step3, step4, column_name, final_value
    FROM (SELECT * FROM recovery_attempts WHERE input = 'all' AND outcome = 'recovered')
    UNPIVOT (final_value FOR column_name IN (COLUMNS('^(elect|vote).*')))
)
SELECT
    return_id, column_name, raw_cells.value AS raw_value, final_value,
    CASE
        WHEN column_name = 'voters' AND step1 THEN 'ballot_sum'
        WHEN column_name = 'voters_m' AND step2 OR column_name = 'electors' AND step3
            OR column_name = 'electors_m' AND step4 THEN 'province_ratio'
        WHEN final_value = 0 THEN 'zero_fill'
        ELSE 'digit_salvage'
    END AS repair
FROM final_cells
JOIN raw_cells USING (return_id, column_name)
LEFT JOIN integer_cells USING (return_id, column_name)
WHERE integer_cells.value IS DISTINCT FROM final_value
