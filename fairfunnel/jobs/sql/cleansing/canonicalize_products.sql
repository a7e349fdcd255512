-- Events with the product master's attributes.
-- uses: master
SELECT event_time, event_type, e.product_id, user_id, user_session, price, m.product_id IS NOT NULL AS in_catalogue,
    m.category_id, coalesce(m.category_code, 'unmapped') AS category_code, m.brand,
    in_catalogue AND m.brand IS NULL AS is_unbranded, base_price
FROM ecommerce_events e LEFT JOIN master m ON m.product_id = e.product_id
