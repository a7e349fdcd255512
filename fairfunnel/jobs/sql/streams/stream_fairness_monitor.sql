-- Disparate impact in every seven-day window.
-- uses: cohorts
SELECT (event_time AT TIME ZONE 'UTC')::DATE - age::INTEGER AS window_start,
    count(*) FILTER (high AND event_type = 'view') AS views_high,
    count(*) FILTER (high AND event_type = 'purchase') AS purchases_high,
    count(*) FILTER (NOT high AND event_type = 'view') AS views_low,
    count(*) FILTER (NOT high AND event_type = 'purchase') AS purchases_low,
    purchases_high * nullif(views_low, 0) / nullif(views_high * purchases_low, 0) AS di_ratio,
    coalesce(di_ratio < 0.85, false) AS alert
FROM (
    SELECT event_time, event_type, high, unnest(range(7)) AS age FROM ecommerce_events JOIN cohorts USING (user_id)
    WHERE event_type IN ('view', 'purchase') AND event_time IS NOT NULL
)
GROUP BY window_start
