SELECT *, total_price * (copies - 1) AS surplus_revenue
FROM (SELECT *, count(*) AS copies FROM fct_transactions GROUP BY ALL)
WHERE copies > 1
