SELECT *, quantity::BIGINT * unit_price AS expected_total,
       total_price - expected_total AS difference
FROM fct_transactions
WHERE difference <> 0
