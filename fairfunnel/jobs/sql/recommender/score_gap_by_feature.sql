-- uses: contributions, cohorts
SELECT model_version_id, feature_name, count(*) FILTER (high) AS n_high, count(*) FILTER (NOT high) AS n_low,
    avg(coalesce(contribution, 0)) FILTER (high) AS mean_high,
    avg(coalesce(contribution, 0)) FILTER (NOT high) AS mean_low,
    mean_high - mean_low AS gap
FROM (SELECT DISTINCT * FROM recommendation_log)
JOIN cohorts USING (user_id)
JOIN (SELECT DISTINCT model_version_id, feature_name FROM model_weights WHERE feature_name IS NOT NULL)
    USING (model_version_id)
LEFT JOIN contributions USING (rec_id, feature_name)
GROUP BY model_version_id, feature_name
