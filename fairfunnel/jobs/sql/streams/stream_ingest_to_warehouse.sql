-- The keys of the facts that the feed leaves behind.
-- uses: valid_events
SELECT DISTINCT event_time, user_session AS session_uuid, product_id, event_type AS event_type_code FROM valid_events
