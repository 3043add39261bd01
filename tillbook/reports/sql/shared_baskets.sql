WITH contents AS ${basket_items}
SELECT a.item_key AS item_a, b.item_key AS item_b, count(*) AS pair_baskets
FROM contents a JOIN contents b USING (customer_key, time_key, store_key)
WHERE a.item_key <> b.item_key
GROUP BY ALL
