WITH counts AS (
    SELECT 'fct_transactions' AS table_name, count(*) AS row_count, ${fact_rule_counts} AS rules
    FROM fct_transactions
    UNION ALL
    SELECT 'dim_item', count(*), [
        {'rule': 'null_item_key', 'good_rows': count(item_key)},
        {'rule': 'null_desc', 'good_rows': count("desc")},
        {'rule': 'null_item_name', 'good_rows': count(item_name)},
        {'rule': 'null_unit_price', 'good_rows': count(unit_price)},
        {'rule': 'negative_unit_price', 'good_rows': count(*) FILTER (unit_price > 0)}
    ]
    FROM dim_item
    UNION ALL
    SELECT 'dim_time', count(*), [{'rule': 'null_time_key', 'good_rows': count(time_key)}]
    FROM dim_time
)
SELECT table_name, table_name || '_' || r.rule AS metric,
       CASE WHEN row_count > 0 THEN r.good_rows / row_count * 100 ELSE 0 END AS value
FROM (SELECT table_name, row_count, unnest(rules) AS r FROM counts)
