-- The first delivery of each valid event.
-- uses: valid_events
SELECT *
FROM valid_events
QUALIFY row_number() OVER (
    PARTITION BY event_time, user_session, product_id, event_type ORDER BY received_at, user_id, price
) = 1
