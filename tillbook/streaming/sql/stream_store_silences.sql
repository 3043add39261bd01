WITH gaps AS (
    SELECT store_key, arrived_at AS last_seen_at,
           lead(arrived_at) OVER (PARTITION BY store_key ORDER BY arrived_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(arrived_at) OVER ())) - epoch_us(arrived_at) AS micros
    FROM transaction_feed
)
SELECT store_key, last_seen_at, resumed_at, micros // 1000000 AS silent_seconds
FROM gaps
WHERE store_key IS NOT NULL AND micros > 86400000000
