-- The time since each event's like predecessor.
-- uses: gaps
SELECT user_id, product_id, event_type, event_time, gap / 1000000 AS gap_seconds,
    coalesce(gap < 1000000, false) AS near_duplicate
FROM gaps
