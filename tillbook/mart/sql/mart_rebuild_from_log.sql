SELECT * FROM ${newest_log_rows}
