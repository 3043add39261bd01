WITH earners AS (
    SELECT item_key, sum(total_price)::BIGINT AS revenue
    FROM fct_transactions
    WHERE item_key IS NOT NULL
    GROUP BY item_key
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS so_far,
           sum(revenue) OVER () AS total
    FROM earners
    WINDOW ranking AS (ORDER BY revenue DESC, item_key)
)
SELECT item_key, revenue, position, so_far / total AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
