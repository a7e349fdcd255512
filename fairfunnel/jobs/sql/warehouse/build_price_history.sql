-- One row per run of a product's price.
-- uses: price_runs
SELECT product_id, price, nullif(base_price, price) AS list_price, valid_from, valid_to
FROM price_runs LEFT JOIN product_catalogue USING (product_id) WHERE edition = 'merged'
