-- Raw events that meet every constraint of the fact table, with lower-cased sessions.
SELECT * REPLACE (lower(user_session) AS user_session)
FROM ecommerce_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0
  AND event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')
  AND regexp_full_match(user_session, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
  AND event_time <= TIMESTAMPTZ '2025-01-13 00:05:00+00'
