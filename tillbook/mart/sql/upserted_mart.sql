WITH batch AS ${stamped_summary} SELECT * FROM ${log_with_batch}
