WITH origins AS (
    SELECT item_key, supplier, man_country AS text, ${folded_text} AS country FROM dim_item
), cells AS (
    SELECT ['both', 'supplier', 'country', 'total'][grouping(supplier, country) + 1] AS grouped_by,
           supplier, country, coalesce(sum(total_price), 0)::BIGINT AS revenue,
           coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
           coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
           count(DISTINCT item_key) AS item_count
    FROM fct_transactions LEFT JOIN origins USING (item_key)
    GROUP BY CUBE (supplier, country)
    HAVING count(*) > 0
)
SELECT *, units_returned / nullif(units_sold, 0) AS return_rate FROM cells
