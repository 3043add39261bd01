SELECT * FROM dq_metrics
UNION ALL
SELECT 'dag_daily_transaction_summary', *, TIMESTAMP '2024-01-01' FROM ${source_scores}
