WITH judged AS (
    SELECT record_id, count(*) AS fields,
           bool_or(value IS NOT NULL AND CASE kind
               WHEN 'i' THEN NOT regexp_full_match(value, '[+-]?[0-9]+')
                   OR try_cast(value AS INTEGER) IS NULL
               WHEN 'f' THEN NOT regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   OR NOT coalesce(isfinite(try_cast(value AS FLOAT)), false)
               ELSE false END) AS bad_number,
           bool_or(kind = 't' AND length(value) > 50) AS long_text
    FROM ${csv_fields}
    GROUP BY record_id
)
SELECT record_id, table_name, file_name, record_no,
       CASE WHEN fields IS NULL THEN 'quoting'
            WHEN fields <> length(kinds) THEN 'field_count'
            WHEN bad_number THEN 'number'
            WHEN long_text THEN 'length' END AS reason
FROM csv_records JOIN ${csv_layouts} l USING (table_name) LEFT JOIN judged USING (record_id)
WHERE record_no <> 1 AND reason IS NOT NULL
