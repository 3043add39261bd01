SELECT *, concat_ws(',',
    CASE WHEN coalesce(quantity, 0) <= 0 THEN 'negative_quantity' END,
    CASE WHEN coalesce(total_price, 0) <= 0 THEN 'negative_total_price' END,
    CASE WHEN coalesce(unit_price, 0) <= 0 THEN 'negative_unit_price' END,
    CASE WHEN customer_key IS NULL THEN 'null_customer_key' END,
    CASE WHEN item_key IS NULL THEN 'null_item_key' END,
    CASE WHEN quantity IS NULL THEN 'null_quantity' END,
    CASE WHEN time_key IS NULL THEN 'null_time_key' END,
    CASE WHEN total_price IS NULL THEN 'null_total_price' END,
    CASE WHEN unit_price IS NULL THEN 'null_unit_price' END
) AS failed_rules
FROM fct_transactions
WHERE failed_rules <> ''
