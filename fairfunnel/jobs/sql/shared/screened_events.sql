-- Every event with all the reasons to quarantine it.
SELECT e.*, concat_ws(',',
    if(regexp_full_match(user_session, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'), NULL, 'bad_session'),
    if(event_type IN ('view', 'cart', 'remove_from_cart', 'purchase'), NULL, 'bad_type'),
    if(event_time > TIMESTAMPTZ '2025-01-13 00:05:00+00', 'future_time', NULL),
    if(event_time IS NULL OR user_id IS NULL OR e.product_id IS NULL OR price IS NULL, 'missing_field', NULL),
    if(price < 0, 'negative_price', NULL),
    if(price = 0 AND free_tier IS NOT TRUE, 'zero_price', NULL)
) AS reasons
FROM ecommerce_events e LEFT JOIN product_catalogue c ON c.product_id = e.product_id
