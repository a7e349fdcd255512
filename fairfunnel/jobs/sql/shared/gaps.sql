-- Each event with the microseconds since the one before it of the same user, product and type.
SELECT *, CASE WHEN user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL THEN
    epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
        PARTITION BY user_id, product_id, event_type
        ORDER BY event_time NULLS LAST, received_at, user_session NULLS LAST, price NULLS LAST
    )
END AS gap
FROM ecommerce_events
