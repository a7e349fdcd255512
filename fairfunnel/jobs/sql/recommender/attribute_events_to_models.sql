-- Each event with the recommendation that led to it.
-- uses: offers
SELECT event_time, event_type, e.product_id, e.user_id, user_session, rec_id, model_version_id, rank,
    (epoch_us(event_time) - epoch_us(rec_timestamp)) / 1000000 AS lag_seconds
FROM (SELECT *, row_number() OVER () AS event_no FROM ecommerce_events) e
LEFT JOIN offers o
    ON o.user_id = e.user_id AND o.product_id = e.product_id AND o.session_uuid = lower(e.user_session)
    AND o.rec_timestamp <= e.event_time
QUALIFY row_number() OVER (PARTITION BY event_no ORDER BY rec_timestamp DESC) = 1
