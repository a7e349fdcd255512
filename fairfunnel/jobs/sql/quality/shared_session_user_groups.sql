-- Users connected by chains of shared sessions.
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, lower(user_session) AS visit FROM ecommerce_events
    WHERE regexp_full_match(user_session, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
), links AS (
    SELECT a.user_id, b.user_id AS other, visit FROM visits a JOIN visits b USING (visit) WHERE a.user_id <> b.user_id
), reachable AS (
    SELECT user_id, other FROM links
    UNION SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    (SELECT count(DISTINCT visit) FROM links WHERE links.user_id = reachable.user_id) AS n_shared_sessions
FROM reachable GROUP BY user_id
