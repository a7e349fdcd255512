-- The catalogue with overrides applied and malformed codes removed.
SELECT * REPLACE (
    coalesce(brand_override, brand) AS brand,
    if(regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+){1,4}'), category_code, NULL) AS category_code
)
FROM product_catalogue
