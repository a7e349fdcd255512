-- Rows that refer to a missing parent.
WITH links (constraint_name, value, found) AS (
    SELECT 'event_product', product_id::VARCHAR, product_id IN (SELECT product_id FROM product_catalogue)
    FROM ecommerce_events
    UNION ALL SELECT 'event_user', user_id::VARCHAR, user_id IN (SELECT user_id FROM account_changes)
        FROM ecommerce_events
    UNION ALL SELECT 'location_zip', zip, zip IN (SELECT zip FROM zip_reference) FROM user_location
    UNION ALL SELECT 'rec_product', product_id::VARCHAR, product_id IN (SELECT product_id FROM product_catalogue)
        FROM recommendation_log
    UNION ALL SELECT 'rec_model', model_version_id::VARCHAR,
        model_version_id IN (SELECT model_version_id FROM model_versions)
        FROM recommendation_log
    UNION ALL SELECT 'rec_session', session_uuid, session_uuid IN (SELECT user_session FROM ecommerce_events)
        FROM recommendation_log
    UNION ALL SELECT 'feature_rec', rec_id::VARCHAR, rec_id IN (SELECT rec_id FROM recommendation_log) FROM feature_log
    UNION ALL SELECT unnest([
        'event_product', 'event_user', 'location_zip', 'rec_product', 'rec_model', 'rec_session', 'feature_rec'
    ]), NULL, NULL
)
SELECT constraint_name, count(value) AS n_checked, count(value) FILTER (found IS NOT TRUE) AS n_orphan_rows,
    count(DISTINCT value) FILTER (found IS NOT TRUE) AS n_missing_keys, n_orphan_rows = 0 AS passed
FROM links GROUP BY constraint_name
