WITH files AS (
    SELECT table_name, file_name, count(*) FILTER (record_no <> 1) AS records,
           count(*) FILTER (record_id IN (SELECT record_id FROM ${csv_record_quarantine}))
               AS bad_records
    FROM csv_records
    WHERE table_name IN (SELECT table_name FROM ${csv_layouts})
    GROUP BY ALL
)
SELECT f.table_name, f.file_name, records, bad_records,
       count(DISTINCT v.record_id) AS rows_loaded,
       count(v.record_id) FILTER (v.value IS NULL) AS null_fields,
       count(*) FILTER (v.value = '') AS empty_fields,
       coalesce(sum(try_cast(v.value AS INTEGER)) FILTER (v.kind = 'i'), 0)::BIGINT AS int_total
FROM files f
LEFT JOIN ${csv_fields} v
    ON v.table_name = f.table_name AND v.file_name = f.file_name AND f.bad_records = 0
GROUP BY ALL
