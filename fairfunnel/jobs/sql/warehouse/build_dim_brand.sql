-- The distinct brands.
-- omits: brand_id
SELECT DISTINCT brand AS brand_name FROM ecommerce_events WHERE brand IS NOT NULL
