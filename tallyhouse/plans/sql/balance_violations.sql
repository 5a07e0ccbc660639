-- The returns whose ballots and voters differ.
SELECT
    return_id, region, province, town, voters,
    votes_yes + votes_no + votes_blank + votes_invalid + votes_contested AS ballot_sum,
    ballot_sum - voters AS excess
FROM classify_returns
WHERE status = 'unbalanced'
