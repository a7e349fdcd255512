-- One row per session of the facts.
-- uses: facts
SELECT user_session AS session_uuid, first(user_id ORDER BY event_time, user_id) AS user_id,
    min(event_time) AS started_at,
    max(event_time) AS last_event_at, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM facts GROUP BY user_session
