WITH RECURSIVE numbers AS (
    SELECT DISTINCT customer_key, kind, regexp_replace(text, '[^0-9]', '', 'g') AS digits
    FROM dim_customer UNPIVOT (text FOR kind IN (contact_no, nid))
    WHERE customer_key IS NOT NULL AND regexp_matches(text, '[1-9]')
), spokes AS (
    SELECT customer_key AS a, min(customer_key) OVER (PARTITION BY kind, digits) AS b FROM numbers
), links AS (
    SELECT a, b FROM spokes UNION ALL SELECT b, a FROM spokes
), reached (customer_key, origin) AS (
    SELECT customer_key, customer_key FROM dim_customer
    WHERE customer_key NOT IN (SELECT a FROM spokes WHERE b < a) AND customer_key IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_key WHERE origin < b
)
SELECT customer_key, min(origin) AS person_key, count(*) OVER (PARTITION BY min(origin)) AS accounts
FROM reached
GROUP BY customer_key
