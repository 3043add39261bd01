WITH dates AS ${snapshot_dates},
value_sets AS (
    SELECT run_date, item_key, list_sort(list(DISTINCT COLUMNS(* EXCLUDE (run_date, item_key))))
    FROM item_snapshots
    WHERE item_key IS NOT NULL
    GROUP BY run_date, item_key
), earlier AS (
    SELECT v.* REPLACE (next_run_date AS run_date) FROM value_sets v JOIN dates USING (run_date)
), compared AS (
    SELECT run_date, item_key,
           CASE WHEN a.item_key IS NULL THEN 'added' WHEN b.item_key IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',',
               CASE WHEN a."desc" IS DISTINCT FROM b."desc" THEN 'desc' END,
               CASE WHEN a.item_name IS DISTINCT FROM b.item_name THEN 'item_name' END,
               CASE WHEN a.man_country IS DISTINCT FROM b.man_country THEN 'man_country' END,
               CASE WHEN a.supplier IS DISTINCT FROM b.supplier THEN 'supplier' END,
               CASE WHEN a.unit IS DISTINCT FROM b.unit THEN 'unit' END,
               CASE WHEN a.unit_price IS DISTINCT FROM b.unit_price THEN 'unit_price' END
           ) AS differing
    FROM earlier a FULL JOIN value_sets b USING (run_date, item_key)
)
SELECT run_date, item_key, previous_run_date, change,
       CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared JOIN dates USING (run_date)
WHERE previous_run_date IS NOT NULL AND differing <> ''
