SELECT record_id, v[1] AS item_key, v[2] AS item_name, v[3] AS "desc", v[4]::FLOAT AS unit_price,
       v[5] AS man_country, v[6] AS supplier, v[7] AS unit
FROM (
    SELECT record_id, list(value ORDER BY position) AS v
    FROM ${csv_fields}
    WHERE table_name = 'dim_item'
      AND record_id NOT IN (SELECT record_id FROM ${csv_record_quarantine})
    GROUP BY record_id
)
