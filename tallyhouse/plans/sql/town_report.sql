-- The measures of each clean return, and its turnout rank in the province.
SELECT
    return_id, region, province, town,
    electors_m, electors - electors_m AS electors_f, electors,
    sign(voters) * sign(electors)
        * ((20000 * abs(voters) + abs(electors)) // nullif(2 * abs(electors), 0)) / 1e4 AS turnout,
    sign(COLUMNS('^votes_(.*)')) * sign(voters)
        * ((20000 * abs(COLUMNS('^votes_(.*)')) + abs(voters)) // nullif(2 * abs(voters), 0))
        / 1e4 AS "share_\1",
    IF(turnout IS NULL, NULL, rank() OVER (PARTITION BY province ORDER BY turnout DESC NULLS LAST))
        AS turnout_rank
FROM clean_returns
