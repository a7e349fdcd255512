-- Shoppers, funnel counts and complaints per county.
-- uses: crosswalk_records, complaint_records
WITH counties AS (
    SELECT zip, first(geoid ORDER BY res_ratio DESC NULLS LAST, geoid) AS geoid
    FROM crosswalk_records
    WHERE zip IS NOT NULL AND geoid IS NOT NULL
      AND response_id = (SELECT first(response_id ORDER BY fetched_at DESC, response_id DESC) FROM crosswalk_records)
    GROUP BY zip
), residents AS (
    SELECT user_id, min(lpad(digits, 5, '0')) AS zip
    FROM (SELECT user_id, regexp_replace(trim(zip, ' '), '-[0-9]{4}$', '') AS digits FROM user_location)
    WHERE regexp_full_match(digits, '[0-9]{3,5}')
    GROUP BY user_id
), complaints AS (
    SELECT geoid, count(DISTINCT record ->> 'complaint_id') AS n
    FROM complaint_records JOIN counties ON zip = (record ->> 'zip_code')
    GROUP BY geoid
)
SELECT geoid, count(DISTINCT zip) AS n_zips, count(DISTINCT residents.user_id) AS n_users,
    count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(max(n), 0) AS n_complaints
FROM counties
LEFT JOIN residents USING (zip)
LEFT JOIN ecommerce_events USING (user_id)
LEFT JOIN complaints USING (geoid)
GROUP BY geoid
