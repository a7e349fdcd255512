-- A user lives where their account says, or else at the lowest ZIP code that the overlay gives them.
-- uses: facts, homes, census, build_dim_zip
WITH loaded AS (
    SELECT user_id, product_id, lower(session_uuid) AS user_session, rec_timestamp,
        arg_max(model_version_id, rec_id) AS model_version_id
    FROM recommendation_log
    SEMI JOIN model_versions USING (model_version_id) SEMI JOIN product_catalogue USING (product_id)
    WHERE rank BETWEEN 1 AND 200 AND rec_timestamp <= TIMESTAMPTZ '2025-01-13 00:00:00+00'
    GROUP BY ALL
), overlaid AS (
    SELECT user_id, min(lpad(digits, 5, '0')) AS zip5
    FROM (SELECT *, regexp_replace(trim(zip, ' '), '-[0-9]{4}$', '') AS digits FROM user_location)
    ANTI JOIN homes USING (user_id)
    WHERE regexp_full_match(digits, '[0-9]{3,5}')
    GROUP BY ALL
), placed AS (
    SELECT user_id, year, pct_black + pct_hispanic > 50 AS high
    FROM (FROM homes UNION ALL FROM overlaid) SEMI JOIN build_dim_zip USING (zip5) JOIN census USING (zip5)
)
SELECT model_version_id, date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week_start,
    count(*) FILTER (is_view) AS n_views, count(*) FILTER (NOT is_view) AS n_purchases,
    count(*) FILTER (is_view AND high) AS views_high, count(*) FILTER (NOT is_view AND high) AS purchases_high,
    count(*) FILTER (is_view AND NOT high) AS views_low, count(*) FILTER (NOT is_view AND NOT high) AS purchases_low,
    purchases_high * nullif(views_low, 0) / nullif(views_high * purchases_low, 0) AS di_ratio,
    coalesce(di_ratio >= 0.85, false) AS passed
FROM (SELECT *, event_type = 'view' AS is_view FROM facts WHERE event_type IN ('view', 'purchase')) f
ASOF JOIN loaded o
    ON o.user_id = f.user_id AND o.product_id = f.product_id AND o.user_session = f.user_session
    AND o.rec_timestamp <= f.event_time
LEFT JOIN placed p ON p.user_id = f.user_id AND p.year = year(event_time AT TIME ZONE 'UTC')
WHERE f.user_id NOT IN (SELECT user_id FROM account_changes WHERE change_type = 'erase_request')
GROUP BY 1, 2
