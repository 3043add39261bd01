SELECT * FROM dq_metrics
