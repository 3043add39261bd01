SELECT coalesce(m.transaction_date, s.transaction_date) AS transaction_date,
       coalesce(m.item_category, s.item_category) AS item_category,
       CASE WHEN m.updated_at IS NULL THEN 'missing'
            WHEN s.count_transacting_customer IS NULL THEN 'stale'
            WHEN m.total_transaction_value IS DISTINCT FROM s.total_transaction_value
              OR m.total_goods_sold IS DISTINCT FROM s.total_goods_sold
              OR m.count_transacting_customer IS DISTINCT FROM s.count_transacting_customer
            THEN 'different' END AS status,
       m.total_transaction_value AS mart_revenue,
       s.total_transaction_value AS source_revenue
FROM ${newest_log_rows} m
FULL JOIN ${daily_transaction_summary} s
    ON m.transaction_date IS NOT DISTINCT FROM s.transaction_date
   AND m.item_category IS NOT DISTINCT FROM s.item_category
WHERE status IS NOT NULL
