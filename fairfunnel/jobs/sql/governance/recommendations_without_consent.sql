-- Recommendations served without a standing consent.
SELECT rec_id, r.user_id, model_version_id, rec_timestamp, if(ts IS NULL, 'no_record', 'revoked') AS reason,
    ts AS revoked_at
FROM (SELECT DISTINCT * FROM recommendation_log WHERE user_id IS NOT NULL) r
ASOF LEFT JOIN (
    SELECT user_id, ts, arg_max(granted, consent_id) AS granted
    FROM consent_log WHERE consent_type = 'personalised_recs' GROUP BY user_id, ts
) c ON c.user_id = r.user_id AND c.ts <= r.rec_timestamp
WHERE granted IS NOT TRUE
