WITH lines AS (
    SELECT arrival_date, transaction_date, total_price,
           (arrival_date - transaction_date)::INTEGER AS delay
    FROM ${stream_feed_ingest} f LEFT JOIN ${dated_times} t USING (time_key)
)
SELECT arrival_date,
       CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'same_day'
            WHEN delay BETWEEN 1 AND 7 THEN 'week' WHEN delay BETWEEN 8 AND 30 THEN 'month'
            WHEN delay > 30 THEN 'older' ELSE 'undated' END AS lateness,
       count(*) AS row_count, sum(total_price)::BIGINT AS revenue,
       count(DISTINCT transaction_date) AS days_touched, max(delay) AS max_delay_days
FROM lines
GROUP BY 1, 2
