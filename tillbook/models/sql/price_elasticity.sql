WITH observations AS (
    SELECT ${cleaned_label} AS item_category, quantity,
           f.unit_price::DOUBLE / i.unit_price::DOUBLE AS ratio
    FROM fct_transactions f JOIN dim_item i USING (item_key)
    WHERE "desc" IS NOT NULL AND quantity > 0 AND i.unit_price > 0 AND ratio BETWEEN 0.5 AND 2
)
SELECT item_category, count(*) AS observations,
       regr_slope(ln(quantity), ln(ratio)) AS elasticity,
       regr_intercept(ln(quantity), ln(ratio)) AS intercept
FROM observations
GROUP BY item_category
HAVING count(*) >= 30 AND count(DISTINCT ratio) >= 2
