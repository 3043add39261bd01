WITH fct_transactions AS ${feed_lines} SELECT * FROM ${daily_transaction_summary}
