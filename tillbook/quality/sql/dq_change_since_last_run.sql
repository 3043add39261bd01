WITH earlier AS (
    SELECT table_name, metric, first(value ORDER BY processed_at DESC, value) AS previous_value,
           max(processed_at) AS previous_at, count(*) AS stored
    FROM dq_metrics
    WHERE dag_id = 'dag_daily_transaction_summary' AND processed_at < TIMESTAMP '2024-01-01'
    GROUP BY ALL
)
SELECT table_name, metric, value, previous_value, previous_at, coalesce(stored, 0) AS earlier_rows,
       coalesce(value < 90 AND previous_value >= 90, false) AS newly_failing
FROM ${source_scores} s LEFT JOIN earlier USING (table_name, metric)
