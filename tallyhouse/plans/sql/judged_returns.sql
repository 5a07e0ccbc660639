-- The typed returns with their status; guarded holds the text of the three guarded counts.
WITH typed AS (
    SELECT
        return_id, source_file, region, province, town,
        [electors, electors_m, voters] AS guarded,
        try_cast(
            regexp_extract(COLUMNS('^(elect|vote).*'), '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1)
            AS BIGINT
        )::HUGEINT AS "\0"
    FROM trimmed_returns
)
SELECT
    *,
    CASE
        WHEN NOT list_bool_and([regexp_full_match(coalesce(c, ''), '[0-9]+') FOR c IN guarded])
            THEN 'dirty'
        WHEN electors + electors_m + voters + voters_m
            + votes_yes + votes_no + votes_blank + votes_invalid + votes_contested IS NULL
            THEN 'incomplete'
        WHEN voters <> votes_yes + votes_no + votes_blank + votes_invalid + votes_contested
            THEN 'unbalanced'
        WHEN 0 IN (voters, voters_m, votes_yes, votes_no) THEN 'zero'
        ELSE 'clean'
    END AS status
FROM typed
