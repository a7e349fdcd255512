-- Events with missing codes filled from their category id.
-- uses: coded_events
WITH usual AS (
    SELECT category_id, category_code AS code FROM coded_events GROUP BY category_id, category_code
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_code) = 1
)
SELECT event_time, event_type, product_id, user_id, user_session, category_id,
    coalesce(e.category_code, code, 'unmapped') AS category_code,
    CASE WHEN e.category_code IS NOT NULL THEN 'source' WHEN code IS NOT NULL THEN 'backfilled'
        ELSE 'unmapped' END AS origin
FROM ecommerce_events e LEFT JOIN usual USING (category_id)
