-- Each recommendation with its model and features.
-- uses: snapshots
SELECT rec_id, user_id, product_id, rec_timestamp, rank, score, model_version_id, version_string,
    coalesce(deployed_at <= rec_timestamp AND (retired_at IS NULL OR retired_at > rec_timestamp), false)
        AS model_was_live,
    coalesce(names, []) AS feature_names, coalesce(texts, []) AS feature_values
FROM (SELECT DISTINCT * FROM recommendation_log)
LEFT JOIN model_versions USING (model_version_id)
LEFT JOIN (
    SELECT rec_id, list(feature_name ORDER BY feature_name) AS names, list(feature_value ORDER BY feature_name) AS texts
    FROM snapshots WHERE is_last GROUP BY rec_id
) USING (rec_id)
