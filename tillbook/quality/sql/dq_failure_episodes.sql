WITH readings AS (
    SELECT dag_id, table_name, metric, processed_at, min(value) AS value
    FROM dq_metrics
    GROUP BY ALL
), marked AS (
    SELECT *, count(*) FILTER (value >= 90) OVER series AS passes_so_far,
           lead(processed_at) OVER series AS next_at
    FROM readings
    WINDOW series AS (PARTITION BY dag_id, table_name, metric ORDER BY processed_at)
)
SELECT dag_id, table_name, metric, min(processed_at) AS first_failed_at,
       max(processed_at) AS last_failed_at, count(*) AS readings, min(value) AS worst_value,
       last(next_at ORDER BY processed_at) AS recovered_at
FROM marked
WHERE value < 90
GROUP BY dag_id, table_name, metric, passes_so_far
