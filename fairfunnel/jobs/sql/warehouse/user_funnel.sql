-- Each user's funnel over the facts.
-- uses: facts
SELECT user_id, count(*) FILTER (event_type = 'view') AS n_views, count(*) FILTER (event_type = 'cart') AS n_carts,
    count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM facts GROUP BY user_id
