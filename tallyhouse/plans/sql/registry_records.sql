-- The records of the readable registry pages, upper-cased.
SELECT
    upper(record ->> 'Regione') AS region,
    upper(record ->> 'Provincia') AS province,
    upper(record ->> 'Comune') AS town,
    try_cast(record ->> '_id' AS BIGINT) AS id
FROM (
    SELECT unnest(json_extract(IF(json_valid(body), body, '{}'), '$.result.records[*]')) AS record
    FROM registry_pages
)
