-- Disparate impact per model and week, where it is defined.
-- uses: attributed_facts
SELECT *, (purchases_high * views_low) / (views_high * purchases_low) AS metric_value
FROM (
    SELECT model_version_id, week_start,
        count(*) FILTER (high AND event_type = 'view') AS views_high,
        count(*) FILTER (high AND event_type = 'purchase') AS purchases_high,
        count(*) FILTER (NOT high AND event_type = 'view') AS views_low,
        count(*) FILTER (NOT high AND event_type = 'purchase') AS purchases_low
    FROM attributed_facts GROUP BY ALL
)
WHERE least(views_high, views_low, purchases_low) > 0
