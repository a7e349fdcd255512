-- The funnel of the whole log.
-- uses: segments
SELECT views, carts, purchases, view_to_cart, cart_to_purchase, view_to_purchase FROM segments WHERE segment = 'all'
