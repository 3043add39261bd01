WITH lines AS ${joined_lines},
periods AS (
    SELECT 'all' AS level, NULL::DATE AS period_start, * FROM lines
    UNION ALL SELECT 'year', date_trunc('year', transaction_date)::DATE, * FROM lines
    UNION ALL SELECT 'quarter', date_trunc('quarter', transaction_date)::DATE, * FROM lines
    UNION ALL SELECT 'month', date_trunc('month', transaction_date)::DATE, * FROM lines
)
SELECT level, period_start, grouping(item_category) = 1 AS all_categories, item_category,
       sum(total_price)::BIGINT AS total_transaction_value,
       sum(quantity)::BIGINT AS total_goods_sold,
       count(DISTINCT customer_key) AS count_transacting_customer
FROM periods
WHERE level = 'all' OR period_start IS NOT NULL
GROUP BY level, period_start, ROLLUP (item_category)
