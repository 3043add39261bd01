SELECT * EXCLUDE (feed_id, arrived_at) FROM (SELECT DISTINCT * FROM transaction_feed)
