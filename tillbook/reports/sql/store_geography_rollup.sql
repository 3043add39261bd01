SELECT (3 - bit_count(grouping(division, district, upazila)))::INTEGER AS depth,
       division, district, upazila,
       sum(total_price)::BIGINT AS total_transaction_value,
       sum(quantity)::BIGINT AS total_goods_sold,
       count(DISTINCT customer_key) AS count_transacting_customer,
       count(DISTINCT store_key) AS stores
FROM fct_transactions LEFT JOIN dim_store USING (store_key)
GROUP BY ROLLUP (division, district, upazila)
HAVING count(*) > 0
