SELECT * FROM ${newest_log_rows}
WHERE transaction_date IS NULL OR transaction_date NOT BETWEEN '2023-03-01' AND '2023-05-31'
UNION ALL
SELECT * REPLACE (1704153600::BIGINT AS updated_at) FROM ${stamped_summary}
WHERE transaction_date BETWEEN '2023-03-01' AND '2023-05-31'
