SELECT * FROM fct_transactions WHERE customer_key IS NOT NULL
