WITH labels AS (
    SELECT "desc" AS raw_label, ${cleaned_label} AS item_category,
           count(*) FILTER (is_current) AS current_rows,
           count(*) FILTER (NOT is_current) AS snapshot_rows
    FROM (
        SELECT "desc", true AS is_current FROM dim_item
        UNION ALL SELECT "desc", false FROM item_snapshots
    )
    WHERE "desc" IS NOT NULL
    GROUP BY "desc"
)
SELECT *, count(*) OVER (PARTITION BY item_category) AS merged_labels FROM labels
