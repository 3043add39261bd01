WITH text_cells AS (
    SELECT 'fct_transactions' AS table_name, column_name, value
    FROM fct_transactions UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (payment_key, customer_key, time_key, item_key, store_key, unit))
    UNION ALL SELECT 'dim_item', column_name, value
    FROM dim_item UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (item_key, item_name, "desc", man_country, supplier, unit))
    UNION ALL SELECT 'dim_time', column_name, value
    FROM dim_time UNPIVOT INCLUDE NULLS (value FOR column_name IN (time_key, date, week, quarter))
    UNION ALL SELECT 'dim_customer', column_name, value
    FROM dim_customer UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'dim_payment', column_name, value
    FROM dim_payment UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'dim_store', column_name, value
    FROM dim_store UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), number_cells AS (
    SELECT 'fct_transactions' AS table_name, column_name, value::DOUBLE AS value
    FROM fct_transactions UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (quantity, unit_price, total_price))
    UNION ALL SELECT 'dim_item', 'unit_price', unit_price::DOUBLE FROM dim_item
    UNION ALL SELECT 'dim_time', column_name, value::DOUBLE
    FROM dim_time UNPIVOT INCLUDE NULLS (value FOR column_name IN (hour, day, month, year))
), cells AS (
    SELECT table_name, column_name, value AS text, NULL::DOUBLE AS number FROM text_cells
    UNION ALL SELECT table_name, column_name, NULL, value FROM number_cells
)
SELECT c.table_name, c.column_name, count(cells.column_name) AS row_count,
       row_count - count(text) - count(number) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       max(length(text))::INTEGER AS max_length,
       min(number) FILTER (NOT isnan(number)) AS min_number,
       max(number) FILTER (NOT isnan(number)) AS max_number
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
WHERE c.table_name = 'fct_transactions' OR starts_with(c.table_name, 'dim_')
GROUP BY c.table_name, c.column_name
