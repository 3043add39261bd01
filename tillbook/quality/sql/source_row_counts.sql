SELECT 'fct_transactions' AS table_name, count(*) AS row_count FROM fct_transactions
UNION ALL SELECT 'dim_item', count(*) FROM dim_item
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_payment', count(*) FROM dim_payment
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
