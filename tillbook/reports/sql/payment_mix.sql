WITH types AS (SELECT payment_key, trans_type AS text, ${folded_text} AS type FROM dim_payment),
months AS (
    SELECT store_key, date_trunc('month', transaction_date)::DATE AS month_start,
           coalesce(sum(total_price) FILTER (type = 'cash'), 0)::BIGINT AS cash_revenue,
           coalesce(sum(total_price) FILTER (type = 'card'), 0)::BIGINT AS card_revenue,
           coalesce(sum(total_price) FILTER (type = 'mobile'), 0)::BIGINT AS mobile_revenue,
           coalesce(sum(total_price), 0)::BIGINT AS total
    FROM ${dated_lines} f LEFT JOIN types USING (payment_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total - cash_revenue - card_revenue - mobile_revenue AS other_revenue,
       CASE WHEN total > 0 THEN (card_revenue + mobile_revenue) / total END AS cashless_share
FROM months
