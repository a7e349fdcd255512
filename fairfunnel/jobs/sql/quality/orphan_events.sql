-- The events whose user has no location.
SELECT * FROM ecommerce_events e WHERE NOT EXISTS (SELECT 1 FROM user_location l WHERE l.user_id = e.user_id)
