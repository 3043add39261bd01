WITH items AS (
    SELECT ${folded_text} AS item, max(item_category) AS item_category
    FROM (SELECT item_key AS text, item_category FROM ${catalogue_categories})
    WHERE item <> ''
    GROUP BY item
), times AS (
    SELECT ${folded_text} AS moment, max(transaction_date) AS transaction_date
    FROM (SELECT time_key AS text, transaction_date FROM ${dated_times})
    WHERE moment <> ''
    GROUP BY moment
), with_item AS (
    SELECT *, item_key AS text, ${folded_text} AS item FROM fct_transactions
), with_moment AS (
    SELECT *, ${folded_text} AS moment FROM (SELECT * REPLACE (time_key AS text) FROM with_item)
)
SELECT transaction_date, item_category,
       sum(total_price)::BIGINT AS total_transaction_value,
       sum(quantity)::BIGINT AS total_goods_sold,
       count(DISTINCT nullif(${folded_text}, '')) AS count_transacting_customer
FROM (SELECT * REPLACE (customer_key AS text) FROM with_moment) f
LEFT JOIN items USING (item)
LEFT JOIN times USING (moment)
GROUP BY ALL
