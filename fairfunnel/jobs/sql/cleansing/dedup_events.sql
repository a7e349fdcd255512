-- The first received row of each idempotency key.
-- omits: event_hash
SELECT *, count(*) OVER same_event AS n_copies
FROM ecommerce_events
WINDOW same_event AS (PARTITION BY event_time, user_session, product_id, event_type)
QUALIFY row_number() OVER (same_event ORDER BY received_at, user_id, price, category_id, category_code, brand) = 1
