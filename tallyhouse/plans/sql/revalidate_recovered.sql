-- The repaired returns that still have a fault.
SELECT
    return_id, province,
    votes_yes + votes_no + votes_blank + votes_invalid + votes_contested - voters AS ballot_excess,
    0 IN (voters, voters_m, votes_yes, votes_no) AS has_zero,
    voters > electors AS over_electors
FROM recover_returns
WHERE ballot_excess <> 0 OR has_zero OR over_electors
