SELECT DISTINCT customer_key, time_key, store_key, item_key
FROM fct_transactions
WHERE customer_key IS NOT NULL AND time_key IS NOT NULL AND store_key IS NOT NULL
  AND item_key IS NOT NULL
