SELECT coalesce(transaction_date, DATE '1970-01-01') AS transaction_date,
       coalesce(item_category, '(unknown)') AS item_category,
       coalesce(total_transaction_value, 0) AS total_transaction_value,
       coalesce(total_goods_sold, 0) AS total_goods_sold,
       count_transacting_customer
FROM ${stamped_summary}
