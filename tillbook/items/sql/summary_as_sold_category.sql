WITH lines AS ${dated_lines},
labels AS (
    SELECT l.item_key, l.transaction_date,
           first(s."desc" ORDER BY s.run_date DESC, s."desc" DESC NULLS LAST) AS "desc"
    FROM (SELECT DISTINCT item_key, transaction_date FROM lines) l
    JOIN item_snapshots s ON s.item_key = l.item_key AND s.run_date <= l.transaction_date
    GROUP BY l.item_key, l.transaction_date
)
SELECT transaction_date, ${cleaned_label} AS item_category,
       sum(total_price)::BIGINT AS total_transaction_value,
       sum(quantity)::BIGINT AS total_goods_sold,
       count(DISTINCT customer_key) AS count_transacting_customer
FROM lines LEFT JOIN labels USING (item_key, transaction_date)
GROUP BY ALL
