WITH days AS (
    SELECT dag_id, table_name, metric, processed_at::DATE AS run_day, min(value) AS day_value
    FROM dq_metrics
    WHERE isfinite(value)
    GROUP BY ALL
), baselines AS (
    SELECT *, (count(*) OVER recent)::INTEGER AS baseline_days,
           median(day_value) OVER recent AS baseline
    FROM days
    WINDOW recent AS (
        PARTITION BY dag_id, table_name, metric ORDER BY run_day
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, baseline_days >= 7 AND day_value < baseline - 1 AS drifted FROM baselines
