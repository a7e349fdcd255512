-- The funnel of each tier, with the ratio of the high to the low.
-- uses: segments
SELECT segment AS minority_tier, views, carts, purchases, view_to_cart, cart_to_purchase, view_to_purchase,
    di_ratio, di_ratio >= 0.8 AS passed
FROM segments WHERE segment <> 'all'
