SELECT transaction_date, item_category, count_transacting_customer FROM ${daily_transaction_summary}
