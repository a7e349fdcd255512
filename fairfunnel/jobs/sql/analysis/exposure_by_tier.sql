-- The viewed prices of each tier.
-- uses: segments
SELECT segment AS minority_tier, n_priced_views, mean_price, median_price
FROM segments WHERE segment <> 'all' AND n_priced_views > 0
