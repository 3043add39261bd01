WITH dates AS (SELECT time_key, min(transaction_date) AS day FROM ${dated_times} GROUP BY ALL),
lines AS (SELECT * FROM fct_transactions LEFT JOIN dates USING (time_key)),
returns AS (
    SELECT customer_key, item_key, day AS returned_on, -sum(quantity)::BIGINT AS units_returned
    FROM lines
    WHERE quantity < 0
    GROUP BY ALL
), traced AS (
    SELECT r.*, max(day) FILTER (quantity > 0) AS last_bought_on, sum(quantity)::BIGINT AS units_held
    FROM returns r LEFT JOIN lines l
      ON r.customer_key = l.customer_key AND r.item_key = l.item_key
     AND (returned_on IS NULL OR coalesce(day <= returned_on, quantity > 0))
    GROUP BY ALL
)
SELECT *,
       CASE WHEN units_held >= 0 THEN 'covered' WHEN units_held < 0 THEN 'unmatched'
            ELSE 'untraceable' END AS status
FROM traced
