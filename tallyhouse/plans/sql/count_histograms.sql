-- Each count in doubling buckets.
SELECT
    column_name,
    IF(
        value > 0,
        list_max([1::BIGINT << bits FOR bits IN range(63) IF (1::BIGINT << bits) <= value]),
        sign(value)
    ) AS bucket_start,
    sum(cells) AS value_count, min(value) AS min_value, max(value) AS max_value
FROM (SELECT column_name, value, count(*) AS cells FROM integer_cells GROUP BY ALL)
GROUP BY 1, 2
