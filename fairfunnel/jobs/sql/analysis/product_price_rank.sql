-- Each priced product's place by price, from 0 to 1.
SELECT product_id, base_price, percent_rank() OVER (ORDER BY base_price, product_id) AS price_rank
FROM product_catalogue
WHERE base_price IS NOT NULL
