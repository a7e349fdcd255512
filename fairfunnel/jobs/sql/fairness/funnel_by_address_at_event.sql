-- The funnel by the ZIP code in force at each event.
-- uses: address_runs, homes
SELECT a.zip5, count(*) AS n_events, count(DISTINCT e.user_id) AS n_users,
    count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases, count(*) FILTER (a.zip5 <> h.zip5) AS n_moved_since
FROM ecommerce_events e
JOIN address_runs a ON a.user_id = e.user_id AND edition = 'merged'
    AND event_time >= valid_from AND (valid_to IS NULL OR event_time < valid_to)
JOIN homes h ON h.user_id = e.user_id
GROUP BY a.zip5
