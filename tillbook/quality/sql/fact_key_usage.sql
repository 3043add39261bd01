SELECT 'dim_' || replace(column_name, '_key', '') AS dimension, column_name, key_value,
       count(*) AS fact_rows, sum(total_price)::BIGINT AS revenue
FROM fct_transactions UNPIVOT (
    key_value FOR column_name IN (payment_key, customer_key, time_key, item_key, store_key))
GROUP BY ALL
