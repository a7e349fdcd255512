-- Each model's features with their verdict.
-- uses: snapshots
SELECT model_version_id, feature_name, count(DISTINCT snapshot_id) AS n_snapshots, count(DISTINCT rec_id) AS n_recs,
    verdict,
    bool_or(verdict <> 'allowed') OVER (PARTITION BY model_version_id) AS model_blocked
FROM snapshots JOIN (SELECT DISTINCT * FROM recommendation_log) USING (rec_id)
GROUP BY model_version_id, feature_name, verdict
