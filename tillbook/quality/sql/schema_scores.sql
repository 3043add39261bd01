WITH tables AS (
    SELECT 'fct_transactions' AS table_name, list(column_name) AS found,
           ['payment_key', 'customer_key', 'time_key', 'item_key', 'store_key', 'quantity', 'unit',
            'unit_price', 'total_price'] AS expected
    FROM (DESCRIBE SELECT * FROM fct_transactions)
    UNION ALL
    SELECT 'dim_item', list(column_name),
           ['item_key', 'item_name', 'desc', 'unit_price', 'man_country', 'supplier', 'unit']
    FROM (DESCRIBE SELECT * FROM dim_item)
    UNION ALL
    SELECT 'dim_time', list(column_name),
           ['time_key', 'date', 'hour', 'day', 'week', 'month', 'quarter', 'year']
    FROM (DESCRIBE SELECT * FROM dim_time)
)
SELECT table_name, table_name || '_schema_validity' AS metric,
       CASE WHEN list_sort(found) = list_sort(expected) THEN 100 ELSE 0 END::DOUBLE AS value
FROM tables
