-- Every event, flagged if its user has no location.
SELECT event_time, event_type, product_id, user_id, user_session,
    NOT EXISTS (SELECT 1 FROM user_location l WHERE l.user_id = e.user_id) AS is_orphan
FROM ecommerce_events e
