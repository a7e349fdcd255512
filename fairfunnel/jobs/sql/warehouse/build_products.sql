-- Each product's usual brand and category.
-- uses: coded_events
-- omits: brand_id, category_id
WITH brands AS (
    SELECT product_id, brand FROM ecommerce_events WHERE brand IS NOT NULL GROUP BY product_id, brand
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, brand) = 1
), codes AS (
    SELECT product_id, category_code FROM coded_events GROUP BY product_id, category_code
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category_code) = 1
)
SELECT product_id, brand AS brand_name, coalesce(category_code, 'unmapped') AS category_path,
    brand IS NULL AS is_unbranded
FROM (SELECT DISTINCT product_id FROM ecommerce_events WHERE product_id IS NOT NULL)
LEFT JOIN brands USING (product_id) LEFT JOIN codes USING (product_id)
