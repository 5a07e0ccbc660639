-- Each province's rows by status.
SELECT
    region, province, count(*) AS total_rows,
    count_if(status = 'clean') AS clean_rows,
    count_if(status = 'dirty') AS dirty_rows,
    count_if(status = 'incomplete') AS incomplete_rows,
    count_if(status = 'unbalanced') AS unbalanced_rows,
    count_if(status = 'zero') AS zero_rows,
    count_if(town = '') AS nameless_rows,
    (total_rows - clean_rows) / total_rows AS loss_ratio
FROM classify_returns
GROUP BY region, province
