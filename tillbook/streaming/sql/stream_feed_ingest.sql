SELECT DISTINCT *, arrived_at::DATE AS arrival_date FROM transaction_feed
