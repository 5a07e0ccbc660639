-- Each return twice: in the input 'all', and in the input of its own file.
SELECT unnest(['all', 'file:' || source_file]) AS input, * FROM judged_returns
