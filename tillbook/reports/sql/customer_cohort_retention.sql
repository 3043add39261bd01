WITH activity AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_key))::DATE
                  AS cohort_month
    FROM ${dated_lines}
    WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since,
       count(DISTINCT customer_key) AS active_customers, cohort_size,
       count(DISTINCT customer_key) / cohort_size AS retention,
       sum(total_price)::BIGINT AS revenue
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
