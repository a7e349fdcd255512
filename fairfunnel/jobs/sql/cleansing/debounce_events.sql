-- The first event of each burst.
-- uses: gaps
SELECT event_time, event_type, product_id, user_id, user_session, price, received_at
FROM gaps WHERE gap IS NULL OR gap > 2000000
