SELECT run_date, lag(run_date) OVER dates AS previous_run_date,
       lead(run_date) OVER dates AS next_run_date, row_number() OVER dates AS number
FROM (SELECT DISTINCT run_date FROM item_snapshots)
WINDOW dates AS (ORDER BY run_date)
