SELECT dimension, key_value, dimension_rows, variants,
       coalesce(u.fact_rows, 0) AS fact_rows,
       coalesce(u.fact_rows, 0) * (dimension_rows - 1) AS extra_rows,
       coalesce(u.revenue, 0) * (dimension_rows - 1) AS extra_revenue
FROM ${dimension_keys} d LEFT JOIN ${fact_key_usage} u USING (dimension, key_value)
WHERE dimension_rows > 1
