-- What was ranked above each viewed recommendation.
-- uses: viewed_recommendations
SELECT r.rec_id, r.product_id, r.rank,
    coalesce(list(o.product_id ORDER BY o.rank, o.rec_id) FILTER (o.rec_id IS NOT NULL), []) AS products_above,
    count(*) FILTER (NOT o.viewed) AS n_skipped
FROM viewed_recommendations r
LEFT JOIN viewed_recommendations o
    ON o.user_id = r.user_id AND lower(o.session_uuid) = lower(r.session_uuid)
    AND o.model_version_id = r.model_version_id AND o.rec_timestamp = r.rec_timestamp AND o.rank < r.rank
WHERE r.viewed AND r.rank IS NOT NULL
GROUP BY r.rec_id, r.product_id, r.rank
