-- Events per calendar day, without gaps.
WITH days AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day FROM ecommerce_events)
SELECT calendar.day, count(days.day) AS n_events
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM days) calendar
LEFT JOIN days ON days.day = calendar.day
GROUP BY calendar.day
