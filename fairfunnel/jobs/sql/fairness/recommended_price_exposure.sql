-- The list prices that each model recommends to each cohort.
-- uses: cohorts
SELECT model_version_id, count(*) FILTER (high) AS n_high, count(*) FILTER (NOT high) AS n_low,
    avg(base_price) FILTER (high) AS mean_high, avg(base_price) FILTER (NOT high) AS mean_low,
    median((base_price * 100)::BIGINT) FILTER (high) / 100 AS median_high,
    median((base_price * 100)::BIGINT) FILTER (NOT high) / 100 AS median_low,
    mean_high / nullif(mean_low, 0) AS exposure_ratio
FROM (SELECT DISTINCT * FROM recommendation_log) JOIN cohorts USING (user_id) JOIN product_catalogue USING (product_id)
WHERE base_price IS NOT NULL
GROUP BY model_version_id
