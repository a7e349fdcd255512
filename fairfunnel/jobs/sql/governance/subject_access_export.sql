-- How many rows each table holds about each requesting user.
-- uses: owned_rows
SELECT user_id, requested_at,
    count(*) FILTER (table_name = 'ecommerce_events') AS n_events,
    count(*) FILTER (table_name = 'user_location') AS n_locations,
    count(*) FILTER (table_name = 'account_changes') AS n_account_changes,
    count(*) FILTER (table_name = 'consent_log') AS n_consents,
    count(*) FILTER (table_name = 'recommendation_log') AS n_recommendations,
    count(*) FILTER (table_name = 'feature_log') AS n_features
FROM owned_rows JOIN (
    SELECT user_id, max(changed_at) AS requested_at FROM account_changes WHERE change_type = 'access_request'
    GROUP BY user_id
) USING (user_id)
GROUP BY user_id, requested_at
