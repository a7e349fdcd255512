-- The rows of the fact table.
-- uses: facts
-- omits: event_id, event_hash
SELECT event_time, event_type AS event_type_code, user_id, user_session AS session_uuid, product_id,
    price AS price_at_event
FROM facts
