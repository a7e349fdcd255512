-- Each user's facts and sessions as exported, and as they are after all erasures.
-- uses: facts, known_users
WITH requests AS (
    SELECT user_id,
        user_id IN (SELECT user_id FROM account_changes WHERE change_type = 'access_request') AS exported,
        user_id IN (SELECT user_id FROM account_changes WHERE change_type = 'erase_request') AS erased
    FROM known_users
), editions AS (
    SELECT *, unnest(if(erased, [false], [false, true])) AS is_after FROM facts JOIN requests USING (user_id)
), held AS (
    SELECT is_after, user_id, NULL AS n_events FROM editions
    UNION ALL
    SELECT is_after, first(user_id ORDER BY event_time, user_id), count(*) FROM editions GROUP BY is_after, user_session
)
SELECT user_id, exported, erased,
    count(*) FILTER (exported AND NOT is_after AND n_events IS NULL) AS n_facts_exported,
    count(n_events) FILTER (exported AND NOT is_after) AS n_sessions_exported,
    count(*) FILTER (is_after AND n_events IS NULL) AS n_facts_after,
    count(n_events) FILTER (is_after) AS n_sessions_after,
    coalesce(sum(n_events) FILTER (is_after), 0)::BIGINT AS n_session_events_after
FROM requests LEFT JOIN held USING (user_id)
GROUP BY ALL
