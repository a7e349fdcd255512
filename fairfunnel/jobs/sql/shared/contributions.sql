-- What each logged feature adds to the log odds of its recommendation.
-- uses: snapshots
SELECT rec_id, feature_name, sum(weight::DOUBLE * CASE
    WHEN w.feature_value = s.feature_value THEN 1
    WHEN w.feature_value IS NULL AND regexp_full_match(s.feature_value, '-?[0-9]{1,15}(\.[0-9]+)?')
        THEN try_cast(s.feature_value AS DOUBLE)
END) AS contribution
FROM snapshots s
JOIN (SELECT DISTINCT rec_id, model_version_id FROM recommendation_log) USING (rec_id)
JOIN model_weights w USING (model_version_id, feature_name)
WHERE is_last
GROUP BY ALL
