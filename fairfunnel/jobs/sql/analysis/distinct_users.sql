-- The users who have an event.
SELECT DISTINCT user_id FROM ecommerce_events WHERE user_id IS NOT NULL
