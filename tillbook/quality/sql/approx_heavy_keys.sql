SELECT column_name, key_value, fact_rows AS estimated_rows
FROM ${fact_key_usage}
WHERE fact_rows * 100 >= (SELECT count(*) FROM fct_transactions)
