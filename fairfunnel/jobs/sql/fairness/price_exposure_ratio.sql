-- The cohorts' mean viewed price per top-level category and overall.
-- uses: cohorts, master
SELECT category, count(*) FILTER (high) AS n_high, count(*) FILTER (NOT high) AS n_low,
    avg(price) FILTER (high) AS mean_high, avg(price) FILTER (NOT high) AS mean_low,
    mean_high / nullif(mean_low, 0) AS exposure_ratio
FROM (
    SELECT unnest([coalesce(string_split(master.category_code, '.')[1], 'unmapped'), '(all)']) AS category, price, high
    FROM ecommerce_events JOIN cohorts USING (user_id) LEFT JOIN master USING (product_id)
    WHERE event_type = 'view' AND price IS NOT NULL
)
GROUP BY category
