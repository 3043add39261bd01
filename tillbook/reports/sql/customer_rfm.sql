WITH customers AS (
    SELECT customer_key,
           (max(max(transaction_date)) OVER () - max(transaction_date))::INTEGER AS recency_days,
           count(DISTINCT transaction_date) AS active_days,
           coalesce(sum(total_price), 0)::BIGINT AS revenue,
           count(*) OVER () AS n
    FROM ${dated_lines}
    WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY customer_key
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS m_score
FROM customers
