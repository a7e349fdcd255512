-- Null and repeated values of each primary and unique key.
WITH keys (table_name, key) AS (
    SELECT 'user_location', [user_id::VARCHAR] FROM user_location
    UNION ALL SELECT 'zip_reference', [zip] FROM zip_reference
    UNION ALL SELECT 'recommendation_log', [rec_id::VARCHAR] FROM recommendation_log
    UNION ALL SELECT 'feature_log', [snapshot_id::VARCHAR] FROM feature_log
    UNION ALL SELECT 'ecommerce_events', [event_time::VARCHAR, user_session, product_id::VARCHAR, event_type]
        FROM ecommerce_events
    UNION ALL SELECT 'product_catalogue', [sku] FROM product_catalogue
    UNION ALL SELECT 'account_changes', [user_id::VARCHAR, changed_at::VARCHAR] FROM account_changes
    UNION ALL SELECT 'model_versions', [version_string] FROM model_versions
), kinds AS (
    SELECT unnest(['user_location', 'zip_reference', 'recommendation_log', 'feature_log']) AS table_name,
        'primary' AS kind
    UNION ALL SELECT unnest(['ecommerce_events', 'product_catalogue', 'account_changes', 'model_versions']), 'unique'
)
SELECT table_name, kind, coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS n_null_keys,
    count(*) FILTER (complete AND n > 1) AS n_repeated_keys,
    coalesce(sum(n - 1) FILTER (complete), 0)::BIGINT AS n_surplus_rows,
    n_repeated_keys = 0 AND (kind = 'unique' OR n_null_keys = 0) AS passed
FROM kinds LEFT JOIN (
    SELECT table_name, list_count(key) = len(key) AS complete, count(*) AS n FROM keys GROUP BY table_name, key
) USING (table_name)
GROUP BY table_name, kind
