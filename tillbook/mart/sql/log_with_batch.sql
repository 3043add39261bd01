-- The newest row per key of the load log and a relation named "batch", which wins ties.
SELECT * EXCLUDE (in_batch)
FROM (SELECT *, false AS in_batch FROM summary_load_log UNION ALL SELECT *, true FROM batch)
QUALIFY row_number() OVER (
    PARTITION BY transaction_date, item_category
    ORDER BY updated_at DESC, in_batch DESC, total_transaction_value DESC NULLS LAST,
             total_goods_sold DESC NULLS LAST, count_transacting_customer DESC NULLS LAST
) = 1
