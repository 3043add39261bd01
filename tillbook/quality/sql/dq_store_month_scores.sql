SELECT store_key, month_start, 'fct_transactions_' || r.rule AS metric, row_count,
       r.good_rows AS good_rows, r.good_rows / row_count * 100 AS value
FROM (
    SELECT store_key, date_trunc('month', transaction_date)::DATE AS month_start,
           count(*) AS row_count, unnest(${fact_rule_counts}) AS r
    FROM ${dated_lines}
    GROUP BY 1, 2
)
WHERE value < 90
