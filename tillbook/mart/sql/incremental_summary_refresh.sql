WITH all_facts AS (
    SELECT *, false AS is_new FROM fct_transactions UNION ALL SELECT *, true FROM ${feed_lines}
)
SELECT transaction_date, item_category,
       sum(total_price)::BIGINT AS total_transaction_value,
       sum(quantity)::BIGINT AS total_goods_sold,
       count(DISTINCT customer_key) AS count_transacting_customer,
       CASE WHEN min(is_new) THEN 'inserted' WHEN max(is_new) THEN 'restated' ELSE 'kept' END
           AS status
FROM all_facts
LEFT JOIN ${catalogue_categories} i USING (item_key)
LEFT JOIN ${dated_times} t USING (time_key)
GROUP BY transaction_date, item_category
