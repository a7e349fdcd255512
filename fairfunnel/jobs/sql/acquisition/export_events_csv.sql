-- The event log as it reads back from CSV.
SELECT date_trunc('second', event_time) AS event_time, nullif(event_type, '') AS event_type, product_id, category_id,
    nullif(category_code, '') AS category_code, nullif(brand, '') AS brand, price, user_id,
    nullif(user_session, '') AS user_session
FROM ecommerce_events
