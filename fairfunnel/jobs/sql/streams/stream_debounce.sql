-- One row per burst of like events.
-- uses: gaps
SELECT user_id, product_id, event_type, min(event_time) AS event_time, max(event_time) AS last_time,
    count(*) AS n_events
FROM (
    SELECT *, count(*) FILTER (gap > 2000000)
        OVER (PARTITION BY user_id, product_id, event_type ORDER BY event_time) AS burst
    FROM gaps
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY user_id, product_id, event_type, burst
