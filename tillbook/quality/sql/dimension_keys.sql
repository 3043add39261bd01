-- One row per dimension and non-null key.
SELECT * FROM (
    SELECT 'dim_item' AS dimension, item_key AS key_value, count(*) AS dimension_rows,
           count(DISTINCT d) AS variants
    FROM dim_item d GROUP BY ALL
    UNION ALL
    SELECT 'dim_time', time_key, count(*), count(DISTINCT d) FROM dim_time d GROUP BY ALL
    UNION ALL
    SELECT 'dim_customer', customer_key, count(*), count(DISTINCT d)
    FROM dim_customer d GROUP BY ALL
    UNION ALL
    SELECT 'dim_payment', payment_key, count(*), count(DISTINCT d) FROM dim_payment d GROUP BY ALL
    UNION ALL
    SELECT 'dim_store', store_key, count(*), count(DISTINCT d) FROM dim_store d GROUP BY ALL
)
WHERE key_value IS NOT NULL
