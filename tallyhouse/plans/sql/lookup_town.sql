-- The returns of one town.
SELECT * FROM trimmed_returns WHERE town = 'ROMA'
