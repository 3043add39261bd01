SELECT * FROM summary_load_log
QUALIFY row_number() OVER (
    PARTITION BY transaction_date, item_category
    ORDER BY updated_at DESC, total_transaction_value DESC NULLS LAST,
             total_goods_sold DESC NULLS LAST, count_transacting_customer DESC NULLS LAST
) = 1
