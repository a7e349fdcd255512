-- The events whose category code is well-formed.
SELECT * FROM ecommerce_events WHERE regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+){1,4}')
