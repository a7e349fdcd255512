-- Each event's price against the one in force and the list price.
SELECT e.event_time, event_type, e.product_id, user_id, user_session, price, price_in_force, base_price AS list_price,
    CASE WHEN price_in_force IS NULL THEN 'no_history' WHEN price = price_in_force THEN 'match'
        ELSE 'mismatch' END AS status,
    price_in_force < base_price AS on_sale
FROM ecommerce_events e
ASOF LEFT JOIN (
    SELECT product_id, event_time, max(price) AS price_in_force FROM ecommerce_events WHERE price >= 0 GROUP BY ALL
) p ON p.product_id = e.product_id AND p.event_time <= e.event_time
LEFT JOIN product_catalogue c ON c.product_id = e.product_id
WHERE e.product_id IS NOT NULL AND e.event_time IS NOT NULL
