-- What a load makes of each recommendation.
-- uses: snapshots, valid_events, known_users
WITH judged AS (
    SELECT DISTINCT rec_id, concat_ws(',',
        if(rank BETWEEN 1 AND 200, NULL, 'bad_rank'),
        if(is_uuid, NULL, 'bad_session'),
        if(rec_timestamp > TIMESTAMPTZ '2025-01-13 00:00:00+00', 'future_time', NULL),
        if(user_id IS NULL, 'missing_user', NULL),
        if(model_version_id IN (SELECT model_version_id FROM model_versions), NULL, 'unknown_model'),
        if(product_id IN (SELECT product_id FROM product_catalogue JOIN ecommerce_events USING (product_id)),
            NULL, 'unknown_product'),
        if(is_uuid AND lower(session_uuid) NOT IN (SELECT user_session FROM valid_events), 'unknown_session', NULL),
        if(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known_users), 'unknown_user', NULL)
    ) AS reasons
    FROM (
        SELECT *, regexp_full_match(session_uuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') AS is_uuid
        FROM recommendation_log
    )
)
SELECT rec_id, reasons = '' AS loaded, reasons,
    count(*) FILTER (reasons = '' AND verdict <> 'blocked') AS n_features_loaded,
    count(*) FILTER (verdict = 'blocked') AS n_geo_features
FROM judged LEFT JOIN snapshots USING (rec_id)
GROUP BY rec_id, reasons
