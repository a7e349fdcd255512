-- The size of the event log.
SELECT count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products
FROM ecommerce_events
