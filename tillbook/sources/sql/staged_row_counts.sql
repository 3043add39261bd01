SELECT * FROM ${source_row_counts} WHERE table_name IN ('fct_transactions', 'dim_item', 'dim_time')
