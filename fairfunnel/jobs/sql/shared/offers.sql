-- The deciding recommendation per user, session, product and instant.
SELECT * REPLACE (lower(session_uuid) AS session_uuid)
FROM recommendation_log
WHERE session_uuid <> '' AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, lower(session_uuid), product_id, rec_timestamp ORDER BY rec_id DESC
) = 1
