SELECT transaction_date, item_category, customer_key, quantity, total_price FROM ${joined_lines}
