-- The funnel per hour of event time.
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS n_events,
    count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases, purchases / nullif(views, 0) AS view_to_purchase
FROM ecommerce_events WHERE event_time IS NOT NULL GROUP BY hour_start
