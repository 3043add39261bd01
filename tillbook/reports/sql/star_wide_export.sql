SELECT f.payment_key, f.customer_key, f.time_key, f.item_key, f.store_key, quantity, total_price,
       transaction_date, ${cleaned_label} AS item_category, item_name, c.name AS customer_name,
       trans_type, division, district
FROM ${dated_lines} f
LEFT JOIN dim_item i ON f.item_key = i.item_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_payment p ON f.payment_key = p.payment_key
LEFT JOIN dim_store s ON f.store_key = s.store_key
