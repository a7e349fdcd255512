-- Each distinct feature snapshot with the verdict on its name; is_last marks the one that counts.
SELECT *, snapshot_id = max(snapshot_id) OVER (PARTITION BY rec_id, feature_name) AS is_last,
    CASE
        WHEN list_contains(banned, feature_name) THEN 'blocked'
        WHEN list_contains(banned, lower(feature_name)) OR lower(feature_name) LIKE 'zip%' THEN 'suspect'
        ELSE 'allowed'
    END AS verdict
FROM (
    SELECT DISTINCT *,
        list_value('zip', 'zip5', 'zip_code', 'city', 'state', 'lat', 'lng', 'longitude', 'latitude', 'region_id',
            'neighborhood') AS banned
    FROM feature_log
)
