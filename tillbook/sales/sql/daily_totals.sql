SELECT * EXCLUDE (count_transacting_customer) FROM ${daily_transaction_summary}
