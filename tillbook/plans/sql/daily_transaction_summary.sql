SELECT transaction_date,
       item_category,
       sum(total_price)::BIGINT AS total_transaction_value,
       sum(quantity)::BIGINT AS total_goods_sold,
       count(DISTINCT customer_key) AS count_transacting_customer
FROM ${joined_lines}
GROUP BY ALL
