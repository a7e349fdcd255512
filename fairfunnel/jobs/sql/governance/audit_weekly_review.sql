-- The audit log per week, actor, action and object type.
SELECT date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start, actor, action, object_type,
    count(*) AS n_entries, count(DISTINCT object_id) AS n_objects,
    coalesce(sum(try_cast(
        regexp_extract(json_extract(try_cast(payload AS JSON), '$.rows')::VARCHAR, '^-?[0-9]{1,12}$') AS BIGINT
    )), 0)::BIGINT AS rows_touched,
    actor = 'svc_recommender' AND action = 'JOIN_DEMOGRAPHIC' AS needs_review
FROM audit_log GROUP BY week_start, actor, action, object_type
