WITH months AS (
    SELECT item_category, date_trunc('month', transaction_date)::DATE AS month_start,
           coalesce(sum(total_price), 0)::BIGINT AS revenue
    FROM ${joined_lines}
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
), bases AS (SELECT * FROM months WHERE revenue > 0)
SELECT m.*,
       sum(m.revenue) OVER (
           PARTITION BY m.item_category, year(m.month_start) ORDER BY m.month_start
       )::BIGINT AS revenue_ytd,
       (m.revenue - p.revenue) / p.revenue AS month_growth,
       (m.revenue - y.revenue) / y.revenue AS year_growth
FROM months m
LEFT JOIN bases p ON p.item_category IS NOT DISTINCT FROM m.item_category
                 AND p.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN bases y ON y.item_category IS NOT DISTINCT FROM m.item_category
                 AND y.month_start + INTERVAL 12 MONTHS = m.month_start
