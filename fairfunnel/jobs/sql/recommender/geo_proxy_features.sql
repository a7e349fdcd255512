-- The correlation of each permitted numeric feature with minority share.
-- uses: snapshots
SELECT model_version_id, feature_name, count(*) AS n_pairs,
    if(count(DISTINCT number) > 1 AND count(DISTINCT share) > 1, corr(number, share), NULL) AS correlation,
    coalesce(round(abs(correlation), 12) >= 0.5, false) AS is_proxy
FROM (SELECT *, try_cast(feature_value AS DOUBLE) AS number FROM snapshots)
JOIN (SELECT DISTINCT * FROM recommendation_log) USING (rec_id)
JOIN (SELECT user_id, max(pct_minority) AS share FROM user_location GROUP BY user_id) USING (user_id)
WHERE is_last AND verdict = 'allowed' AND share IS NOT NULL
    AND regexp_full_match(feature_value, '-?[0-9]{1,15}(\.[0-9]+)?')
GROUP BY model_version_id, feature_name
