SELECT transaction_date, item_category,
       total_transaction_value::DOUBLE AS total_transaction_value,
       total_goods_sold::INTEGER AS total_goods_sold,
       count_transacting_customer::INTEGER AS count_transacting_customer,
       1704067200::BIGINT AS updated_at
FROM ${daily_transaction_summary}
