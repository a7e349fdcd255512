-- Located users' facts that followed a recommendation, with its model and their week.
-- uses: facts, offers, cohorts
SELECT f.*, o.model_version_id, high, date_trunc('week', f.event_time AT TIME ZONE 'UTC')::DATE AS week_start
FROM facts f
ASOF JOIN offers o
    ON o.user_id = f.user_id AND o.product_id = f.product_id AND o.session_uuid = f.user_session
    AND o.rec_timestamp <= f.event_time
JOIN cohorts c ON c.user_id = f.user_id
