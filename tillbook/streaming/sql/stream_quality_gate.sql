WITH scores AS (
    SELECT arrival_date, 'fct_transactions_' || r.rule AS metric, row_count,
           r.good_rows / row_count * 100 AS value
    FROM (
        SELECT arrival_date, count(*) AS row_count, unnest(${fact_rule_counts}) AS r
        FROM ${stream_feed_ingest}
        GROUP BY arrival_date
    )
)
SELECT *, value >= 90 AS passed, min(value) OVER (PARTITION BY arrival_date) >= 90 AS day_passed
FROM scores
