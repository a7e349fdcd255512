-- Violations of each CHECK and NOT NULL constraint.
WITH tallies (constraint_name, table_name, n_rows, n_violations) AS (
    SELECT 'event_type_enum', 'ecommerce_events', count(*),
        count(*) FILTER (event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')) FROM ecommerce_events
    UNION ALL SELECT 'price_not_negative', 'ecommerce_events', count(*), count(*) FILTER (price < 0)
        FROM ecommerce_events
    UNION ALL SELECT 'event_not_future', 'ecommerce_events', count(*),
        count(*) FILTER (event_time > TIMESTAMPTZ '2025-01-13 00:05:00+00') FROM ecommerce_events
    UNION ALL SELECT 'event_not_null', 'ecommerce_events', count(*), count(*) FILTER (
        event_time IS NULL OR event_type IS NULL OR user_id IS NULL OR user_session IS NULL OR product_id IS NULL
            OR price IS NULL
    ) FROM ecommerce_events
    UNION ALL SELECT 'zip5_format', 'user_location', count(*),
        count(*) FILTER (NOT regexp_full_match(zip, '[0-9]{5}')) FROM user_location
    UNION ALL SELECT 'email_format', 'account_changes', count(*),
        count(*) FILTER (NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))
        FROM account_changes
    UNION ALL SELECT 'rank_range', 'recommendation_log', count(*), count(*) FILTER (rank < 1 OR rank > 200)
        FROM recommendation_log
    UNION ALL SELECT 'rec_not_future', 'recommendation_log', count(*),
        count(*) FILTER (rec_timestamp > TIMESTAMPTZ '2025-01-13 00:00:00+00') FROM recommendation_log
    UNION ALL SELECT 'rec_not_null', 'recommendation_log', count(*),
        count(*) FILTER (user_id IS NULL OR session_uuid IS NULL OR rank IS NULL) FROM recommendation_log
    UNION ALL SELECT 'no_geo_features', 'feature_log', count(*), count(*) FILTER (
        feature_name IN ('zip', 'zip5', 'zip_code', 'city', 'state', 'lat', 'lng', 'longitude', 'latitude',
            'region_id', 'neighborhood')
    ) FROM feature_log
)
SELECT *, n_violations = 0 AS passed FROM tallies
