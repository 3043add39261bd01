SELECT f.*, i.item_name, i."desc"
FROM fct_transactions f LEFT JOIN dim_item i ON f.item_key = i.item_key
