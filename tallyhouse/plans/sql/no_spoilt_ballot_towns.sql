-- The clean returns without a spoilt ballot.
SELECT return_id, region, province, town, electors, voters
FROM clean_returns
WHERE votes_blank = 0 AND votes_invalid = 0 AND votes_contested = 0
