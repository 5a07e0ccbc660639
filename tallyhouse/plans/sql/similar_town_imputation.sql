-- Yes and no votes from the five nearest donors, found by trying every clean return.
WITH nearest AS (
    SELECT target.return_id, target.province, target.voters, donor
    FROM classify_returns AS target
    LEFT JOIN (SELECT province, c AS donor FROM clean_returns AS c) USING (province)
    WHERE target.voters > 0 AND target.votes_yes IS NULL AND target.votes_no IS NULL
    QUALIFY 5 >= row_number() OVER (
        PARTITION BY target.return_id ORDER BY abs(donor.voters - target.voters), donor.return_id
    )
)
SELECT
    return_id, province, voters, count(donor) AS donor_count,
    voters * sum(donor.votes_yes) // sum(donor.voters) AS estimated_yes,
    voters * sum(donor.votes_no) // sum(donor.voters) AS estimated_no
FROM nearest
GROUP BY return_id, province, voters
