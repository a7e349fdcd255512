-- The session dimension after the whole feed.
-- uses: facts
SELECT user_session AS session_uuid, first(user_id ORDER BY event_time, user_id) AS user_id,
    min(event_time) AS started_at,
    max(event_time) AS last_event_at, count(*) AS n_events
FROM facts GROUP BY user_session
