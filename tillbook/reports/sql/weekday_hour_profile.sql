SELECT store_key, isodow(transaction_date)::INTEGER AS weekday, hour, count(*) AS row_count,
       count(DISTINCT (customer_key, time_key)) FILTER (customer_key IS NOT NULL) AS visits,
       sum(total_price)::BIGINT AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY store_key) AS store_share
FROM fct_transactions JOIN ${dated_times} t USING (time_key)
WHERE store_key IS NOT NULL AND transaction_date IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY 1, 2, 3
