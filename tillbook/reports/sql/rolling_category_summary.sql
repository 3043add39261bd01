WITH lines AS (SELECT * FROM ${joined_lines} WHERE transaction_date IS NOT NULL),
spread AS (SELECT *, unnest(range(28))::INTEGER AS age FROM lines)
SELECT item_category, transaction_date + age AS window_end,
       coalesce(sum(total_price) FILTER (age < 7), 0)::BIGINT AS revenue_7d,
       count(DISTINCT customer_key) FILTER (age < 7) AS customers_7d,
       coalesce(sum(total_price), 0)::BIGINT AS revenue_28d,
       count(DISTINCT customer_key) AS customers_28d
FROM spread
WHERE transaction_date + age <= (SELECT max(transaction_date) FROM lines)
GROUP BY 1, 2
