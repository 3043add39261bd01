SELECT * FROM fct_transactions WHERE quantity > 0
