WITH loads AS (
    SELECT *, [total_transaction_value, total_goods_sold, count_transacting_customer] AS measures
    FROM summary_load_log
    QUALIFY row_number() OVER (
        PARTITION BY transaction_date, item_category, updated_at
        ORDER BY total_transaction_value DESC NULLS LAST, total_goods_sold DESC NULLS LAST,
                 count_transacting_customer DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * EXCLUDE (measures) FROM loads
    QUALIFY measures IS DISTINCT FROM
        lag(measures) OVER (PARTITION BY transaction_date, item_category ORDER BY updated_at)
)
SELECT *, (row_number() OVER versions)::INTEGER AS revision,
       lead(updated_at) OVER versions AS superseded_at
FROM changes
WINDOW versions AS (PARTITION BY transaction_date, item_category ORDER BY updated_at)
