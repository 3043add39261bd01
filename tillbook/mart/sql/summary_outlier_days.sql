WITH days AS (
    SELECT transaction_date, item_category, total_transaction_value AS revenue,
           median(total_transaction_value::DOUBLE)
               OVER (PARTITION BY item_category, isodow(transaction_date)) AS median_revenue
    FROM ${daily_transaction_summary}
    WHERE transaction_date IS NOT NULL AND total_transaction_value IS NOT NULL
), spread AS (
    SELECT *, median(abs(revenue - median_revenue))
                  OVER (PARTITION BY item_category, isodow(transaction_date)) AS mad
    FROM days
)
SELECT *, (revenue - median_revenue) / mad AS score
FROM spread
WHERE mad > 0 AND abs(revenue - median_revenue) > 5 * mad
