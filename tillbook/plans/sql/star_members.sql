-- What warehouse_star_load returns, without the member ids, whose numbering is free.
WITH facts AS (
    SELECT *, 1 AS load_no FROM fct_transactions UNION ALL SELECT *, 2 FROM ${feed_lines}
), mentions AS (
    SELECT unnest(['dim_item', 'dim_time', 'dim_customer', 'dim_payment', 'dim_store']) AS dimension,
           unnest([item_key, time_key, customer_key, payment_key, store_key]) AS source_key,
           load_no, total_price, true AS is_fact
    FROM facts
    UNION ALL
    SELECT *, 1, NULL, false FROM (
        SELECT 'dim_item', item_key FROM dim_item
        UNION ALL SELECT 'dim_time', time_key FROM dim_time
        UNION ALL SELECT 'dim_customer', customer_key FROM dim_customer
        UNION ALL SELECT 'dim_payment', payment_key FROM dim_payment
        UNION ALL SELECT 'dim_store', store_key FROM dim_store
        UNION ALL
        SELECT unnest(['dim_item', 'dim_time', 'dim_customer', 'dim_payment', 'dim_store']), NULL
    )
)
SELECT dimension, source_key,
       CASE WHEN source_key IS NULL THEN 'unknown' WHEN bool_and(is_fact) THEN 'inferred'
            ELSE 'source' END AS origin,
       min(load_no) AS first_load,
       count(*) FILTER (is_fact) AS fact_rows,
       coalesce(sum(total_price), 0)::BIGINT AS revenue
FROM mentions
GROUP BY dimension, source_key
