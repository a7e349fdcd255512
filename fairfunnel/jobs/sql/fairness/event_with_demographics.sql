-- Facts with their user's current ZIP code and its census figures.
-- uses: facts, homes, census
SELECT event_time, user_session AS session_uuid, product_id, event_type AS event_type_code, user_id,
    price AS price_at_event, homes.zip5, median_hh_income,
    (coalesce(pct_black, 0) + coalesce(pct_hispanic, 0))::DECIMAL(6, 2) AS pct_minority
FROM facts
LEFT JOIN homes USING (user_id)
LEFT JOIN census ON census.zip5 = homes.zip5 AND census.year = year(event_time AT TIME ZONE 'UTC')
