SELECT time_key, transaction_date, year, month, day FROM ${dated_times}
