WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_key, time_key, store_key) AS basket,
           item_category
    FROM fct_transactions JOIN ${catalogue_categories} i USING (item_key)
    WHERE customer_key IS NOT NULL AND time_key IS NOT NULL AND store_key IS NOT NULL
      AND item_category IS NOT NULL
), holdings (basket, categories, baskets, n) AS (
    SELECT basket, [item_category], count(*) OVER (PARTITION BY item_category), max(basket) OVER ()
    FROM contents
    UNION ALL
    SELECT basket, list_append(categories, item_category),
           count(*) OVER (PARTITION BY categories, item_category), n
    FROM holdings JOIN contents USING (basket)
    WHERE baskets >= 2 AND baskets * 500 >= n AND item_category > categories[-1]
)
SELECT DISTINCT categories, len(categories)::INTEGER AS set_size, baskets, baskets / n AS support
FROM holdings
WHERE baskets >= 2 AND baskets * 500 >= n
