-- Each distinct recommendation, and whether the user went on to view it.
SELECT DISTINCT r.*, EXISTS (
    SELECT 1 FROM ecommerce_events e
    WHERE e.event_type = 'view' AND e.user_id = r.user_id AND e.product_id = r.product_id
      AND lower(e.user_session) = lower(r.session_uuid) AND e.user_session <> '' AND e.event_time >= r.rec_timestamp
) AS viewed
FROM recommendation_log r
