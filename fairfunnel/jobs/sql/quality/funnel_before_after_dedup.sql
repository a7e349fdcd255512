-- The funnel of raw, distinct and debounced events.
WITH deduplicated AS (SELECT DISTINCT * EXCLUDE (received_at) FROM ecommerce_events), staged AS (
    SELECT 'raw' AS stage, event_type FROM ecommerce_events
    UNION ALL SELECT 'deduplicated', event_type FROM deduplicated
    UNION ALL SELECT 'debounced', event_type FROM deduplicated
    QUALIFY user_id IS NULL OR product_id IS NULL OR coalesce(
        epoch_us(event_time) - lag(epoch_us(event_time))
            OVER (PARTITION BY user_id, product_id, event_type ORDER BY event_time)
        > 2000000, true
    )
    UNION ALL SELECT unnest(['raw', 'deduplicated', 'debounced']), NULL
)
SELECT stage, count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    carts / nullif(views, 0) AS view_to_cart, purchases / nullif(views, 0) AS view_to_purchase
FROM staged GROUP BY stage
