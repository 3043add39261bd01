WITH item_months AS (
    SELECT item_category, item_key, date_trunc('month', transaction_date)::DATE AS month_start,
           sum(total_price) AS revenue, sum(quantity) AS quantity
    FROM ${joined_lines}
    WHERE transaction_date IS NOT NULL AND item_key IS NOT NULL AND quantity > 0 AND total_price > 0
    GROUP BY ALL
), bases AS (
    SELECT * REPLACE ((month_start + INTERVAL 12 MONTH)::DATE AS month_start) FROM item_months
), totals AS (
    SELECT coalesce(n.item_category, b.item_category) AS item_category,
           coalesce(n.month_start, b.month_start) AS month_start,
           sum(n.revenue)::BIGINT AS revenue,
           sum(b.revenue)::BIGINT AS base_revenue,
           sum(if(b.item_key IS NULL, n.revenue, 0))::BIGINT AS new_revenue,
           sum(if(n.item_key IS NULL, b.revenue, 0))::BIGINT AS dropped_revenue,
           sum(n.quantity * (b.revenue / b.quantity)) AS at_base_prices
    FROM item_months n FULL JOIN bases b
      ON n.item_category IS NOT DISTINCT FROM b.item_category
     AND n.item_key = b.item_key AND n.month_start = b.month_start
    GROUP BY ALL
)
SELECT * EXCLUDE (at_base_prices),
       at_base_prices / (base_revenue - dropped_revenue) AS volume_index,
       (revenue - new_revenue) / at_base_prices AS price_index
FROM totals
WHERE revenue IS NOT NULL AND base_revenue IS NOT NULL
