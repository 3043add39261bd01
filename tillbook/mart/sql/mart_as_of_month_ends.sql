WITH cutoffs AS (
    SELECT month_start::DATE AS cutoff_date
    FROM generate_series(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) m (month_start)
), shown AS (
    SELECT * FROM cutoffs JOIN summary_load_log ON updated_at < epoch(cutoff_date)::BIGINT
    QUALIFY row_number() OVER (
        PARTITION BY cutoff_date, transaction_date, item_category
        ORDER BY updated_at DESC, total_transaction_value DESC NULLS LAST,
                 total_goods_sold DESC NULLS LAST
    ) = 1
)
SELECT cutoff_date, item_category, count(*) AS mart_rows, sum(total_transaction_value) AS revenue,
       sum(total_goods_sold)::BIGINT AS units
FROM shown
GROUP BY ALL
