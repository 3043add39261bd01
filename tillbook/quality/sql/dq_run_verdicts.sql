WITH pauses AS (
    SELECT *, epoch_us(processed_at) - lag(epoch_us(processed_at)) OVER job AS pause
    FROM dq_metrics
    WINDOW job AS (PARTITION BY dag_id ORDER BY processed_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER job AS run
    FROM pauses
    WINDOW job AS (PARTITION BY dag_id ORDER BY processed_at)
), runs AS (
    SELECT dag_id, min(processed_at) AS started_at, max(processed_at) AS ended_at,
           count(DISTINCT (table_name, metric)) AS metrics,
           count(DISTINCT (table_name, metric)) FILTER (value < 90) AS failed_metrics
    FROM numbered
    GROUP BY dag_id, run
)
SELECT dag_id, started_at, ended_at,
       row_number() OVER (PARTITION BY dag_id, started_at::DATE ORDER BY started_at)::INTEGER
           AS attempt,
       metrics, failed_metrics,
       CASE WHEN failed_metrics > 0 THEN 'failed' WHEN metrics < 18 THEN 'incomplete'
            ELSE 'passed' END AS verdict
FROM runs
