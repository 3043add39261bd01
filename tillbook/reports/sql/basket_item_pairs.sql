WITH contents AS ${basket_items},
items AS (SELECT item_key, count(*) AS baskets FROM contents GROUP BY item_key)
SELECT p.*, a.baskets AS baskets_a, b.baskets AS baskets_b,
       pair_baskets / a.baskets AS confidence,
       pair_baskets * (SELECT count(DISTINCT (customer_key, time_key, store_key)) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM ${shared_baskets} p
JOIN items a ON a.item_key = item_a
JOIN items b ON b.item_key = item_b
WHERE item_a < item_b AND pair_baskets >= 3
