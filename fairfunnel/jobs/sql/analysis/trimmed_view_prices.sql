-- Views per tier and price, without outliers.
-- uses: trimmed_views
SELECT minority_tier, price, count(*) AS n_views FROM trimmed_views GROUP BY ALL
