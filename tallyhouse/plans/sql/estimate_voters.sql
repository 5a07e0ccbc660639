-- Voters at the province's turnout, for returns with electors and no votes.
SELECT
    return_id, province, digits[1] AS electors, turnout,
    trunc(digits[1] * turnout)::HUGEINT AS estimated_voters
FROM recovery_attempts
WHERE input = 'all' AND outcome = 'no_votes' AND digits[1] > 0
