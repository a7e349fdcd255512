-- Funnel, viewed prices and tier ratio of the whole log and of each tier.
-- uses: pairs
WITH members AS (
    SELECT 'all' AS segment, event_type, price FROM ecommerce_events
    UNION ALL SELECT 'all', NULL, NULL
    UNION ALL SELECT minority_tier, event_type, price FROM pairs WHERE minority_tier IS NOT NULL
), counts AS (
    SELECT segment,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'cart') AS carts,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(price) FILTER (event_type = 'view') AS n_priced_views,
        sum((price * 100)::BIGINT) FILTER (event_type = 'view') AS cents,
        median((price * 100)::BIGINT) FILTER (event_type = 'view') AS median_cents
    FROM members GROUP BY segment
), rates AS (
    SELECT segment, views, carts, purchases,
        round_even(carts * 10000 / nullif(views, 0), 0) / 10000 AS view_to_cart,
        round_even(purchases * 10000 / nullif(carts, 0), 0) / 10000 AS cart_to_purchase,
        round_even(purchases * 10000 / nullif(views, 0), 0) / 10000 AS view_to_purchase,
        n_priced_views,
        round_even(cents / n_priced_views, 0) / 100 AS mean_price,
        round_even(median_cents, 0) / 100 AS median_price
    FROM counts
)
SELECT *, (
    SELECT round_even(
        1000 * max(round(view_to_purchase * 10000)) FILTER (segment = 'high(>60%)')
        / nullif(max(round(view_to_purchase * 10000)) FILTER (segment = 'low(<30%)'), 0), 0
    ) / 1000 FROM rates
) AS di_ratio
FROM rates
