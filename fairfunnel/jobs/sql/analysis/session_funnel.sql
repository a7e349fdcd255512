-- How far each session got, in time order.
WITH viewed AS (
    SELECT lower(user_session) AS visit, event_type, event_time,
        min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY lower(user_session)) AS viewed_at
    FROM ecommerce_events WHERE event_time IS NOT NULL AND user_session <> ''
), carted AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at)
        OVER (PARTITION BY visit) AS carted_at
    FROM viewed
)
SELECT visit AS user_session, viewed_at, carted_at,
    min(event_time) FILTER (event_type = 'purchase' AND event_time >= carted_at) AS purchased_at,
    CASE WHEN viewed_at IS NULL THEN 'none' WHEN carted_at IS NULL THEN 'view'
        WHEN purchased_at IS NULL THEN 'cart' ELSE 'purchase' END AS stage,
    count(*) FILTER (event_type = 'remove_from_cart') > 0 AS removed
FROM carted GROUP BY visit, viewed_at, carted_at
