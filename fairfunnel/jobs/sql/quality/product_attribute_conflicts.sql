-- The competing codes and brands of each product.
SELECT product_id, attribute, value, count(*) AS n_events, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(*) OVER (PARTITION BY product_id, attribute) AS n_values
FROM ecommerce_events UNPIVOT (value FOR attribute IN (category_code, brand))
WHERE product_id IS NOT NULL
GROUP BY product_id, attribute, value
QUALIFY n_values > 1
