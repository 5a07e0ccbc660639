-- The report with recovery, if it is due.
SELECT * EXCLUDE (input, report) FROM gated_reports WHERE input = 'all' AND report = 'recovered'
