-- The names of the nine counts.
SELECT unnest([
    'electors', 'electors_m', 'voters', 'voters_m',
    'votes_yes', 'votes_no', 'votes_blank', 'votes_invalid', 'votes_contested'
]) AS column_name
