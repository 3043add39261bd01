SELECT * FROM summary_load_log UNION ALL SELECT * FROM ${stamped_summary}
