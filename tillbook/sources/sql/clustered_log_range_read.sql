SELECT * FROM summary_load_log WHERE transaction_date BETWEEN '2022-10-01' AND '2022-12-31'
