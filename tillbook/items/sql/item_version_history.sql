WITH states AS (
    SELECT * FROM item_snapshots JOIN ${snapshot_dates} d USING (run_date)
    WHERE item_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_key, run_date
        ORDER BY "desc" DESC NULLS LAST, unit_price DESC NULLS LAST, supplier DESC NULLS LAST
    ) = 1
), islands AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY item_key, "desc", unit_price, supplier ORDER BY run_date) AS island
    FROM states
)
SELECT item_key,
       row_number() OVER (PARTITION BY item_key ORDER BY min(run_date))::INTEGER AS version,
       "desc", unit_price, supplier, min(run_date) AS valid_from,
       last(next_run_date ORDER BY run_date) AS valid_to
FROM islands
GROUP BY item_key, "desc", unit_price, supplier, island
