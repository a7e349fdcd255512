-- uses: known_users, valid_events
WITH gone AS (
    SELECT DISTINCT user_id FROM account_changes
    WHERE change_type = 'erase_request' AND received_at < TIMESTAMPTZ '2024-12-30 00:00:00+00'
), remaining AS (
    SELECT first(user_id ORDER BY received_at, user_id) AS user_id
    FROM valid_events ANTI JOIN gone USING (user_id)
    GROUP BY event_time, user_session, product_id, event_type
), delivered AS (
    SELECT user_id FROM ecommerce_events
    UNION ALL SELECT user_id FROM account_changes
    UNION ALL SELECT user_id FROM recommendation_log
    UNION ALL SELECT user_id FROM feature_log JOIN (SELECT DISTINCT rec_id, user_id FROM recommendation_log) USING (rec_id)
)
SELECT user_id, user_id IN (FROM gone) AS erased, user_id NOT IN (FROM gone) AS in_warehouse,
    coalesce(n_facts, 0) AS n_facts,
    if(user_id IN (FROM gone), n_delivered, 0) AS n_refused
FROM known_users
LEFT JOIN (SELECT user_id, count(*) AS n_facts FROM remaining GROUP BY ALL) USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n_delivered FROM delivered GROUP BY ALL) USING (user_id)
