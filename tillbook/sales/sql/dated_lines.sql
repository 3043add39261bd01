SELECT f.*, t.transaction_date
FROM fct_transactions f LEFT JOIN ${dated_times} t ON f.time_key = t.time_key
