WITH lines AS ${joined_lines},
signed AS (
    SELECT 'source' AS stage, 1::BIGINT AS sign, total_price, quantity FROM fct_transactions
    UNION ALL SELECT 'summary', 1, total_price, quantity FROM lines
    UNION ALL SELECT 'fan_out', 1, total_price, quantity FROM lines
    UNION ALL SELECT 'fan_out', -1, total_price, quantity FROM fct_transactions
    UNION ALL SELECT 'no_date', 1, total_price, quantity FROM lines WHERE transaction_date IS NULL
    UNION ALL SELECT 'no_category', 1, total_price, quantity FROM lines WHERE item_category IS NULL
)
SELECT stage, coalesce(sum(sign), 0)::BIGINT AS row_count,
       coalesce(sum(sign * total_price), 0)::BIGINT AS revenue,
       coalesce(sum(sign * quantity), 0)::BIGINT AS units
FROM unnest(['source', 'summary', 'fan_out', 'no_date', 'no_category']) stages (stage)
LEFT JOIN signed USING (stage)
GROUP BY stage
