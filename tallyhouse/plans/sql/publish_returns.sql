-- Each return as a routed message.
WITH listed AS (
    SELECT return_id, region, province, town, [*COLUMNS('^(elect|vote).*')] AS counts
    FROM routed_returns
)
SELECT
    return_id, topic, partition_no,
    array_to_string([
        IF(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', f)
        FOR f IN [region, province, town] || [coalesce(nullif(c, ''), 'nan') FOR c IN counts]
    ], ',') || chr(10) AS payload
FROM listed JOIN partition_routes USING (region, province)
