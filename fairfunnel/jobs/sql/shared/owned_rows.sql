-- Every row that holds user data, as its table and its user.
SELECT 'ecommerce_events' AS table_name, user_id FROM ecommerce_events
UNION ALL SELECT 'user_location', user_id FROM user_location
UNION ALL SELECT 'account_changes', user_id FROM account_changes
UNION ALL SELECT 'consent_log', user_id FROM consent_log
UNION ALL SELECT 'recommendation_log', user_id FROM recommendation_log
UNION ALL SELECT 'feature_log', user_id
    FROM feature_log LEFT JOIN (SELECT DISTINCT * FROM recommendation_log) USING (rec_id)
