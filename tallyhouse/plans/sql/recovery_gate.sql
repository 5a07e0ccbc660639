-- What cleaning loses, and whether the report with recovery is due.
SELECT *, recovered_rows > 0 AND 20000 * (total_rows - clean_rows) >= total_rows AS gate_open
FROM (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (status = 'clean') AS clean_rows,
        count(*) FILTER (status IN ('dirty', 'zero')) AS candidate_rows,
        (SELECT count(*) FROM recover_returns) AS recovered_rows,
        (total_rows - clean_rows) / nullif(total_rows, 0) AS loss_ratio
    FROM classify_returns
)
