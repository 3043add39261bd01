WITH totals AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, item_category, item_key,
           sum(total_price)::BIGINT AS revenue, sum(quantity)::BIGINT AS units
    FROM ${joined_lines}
    WHERE transaction_date IS NOT NULL AND item_key IS NOT NULL AND total_price IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, item_category,
       row_number() OVER (
           PARTITION BY month_start, item_category ORDER BY revenue DESC, item_key
       )::INTEGER AS position,
       item_key, revenue, units
FROM totals
QUALIFY position <= 5
