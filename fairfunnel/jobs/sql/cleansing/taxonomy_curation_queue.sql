-- Event codes that are no node of the catalogue's tree.
-- uses: master
SELECT category_code, regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+){1,4}') AS well_formed,
    count(*) AS n_events, count(DISTINCT product_id) AS n_products, min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM ecommerce_events e
WHERE category_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM master m WHERE starts_with(m.category_code || '.', e.category_code || '.'))
GROUP BY category_code
