-- Every event with every location row of its user, and that row's tier.
SELECT e.*, l.zip, l.pct_minority,
    CASE
        WHEN pct_minority <= -0.01 THEN NULL
        WHEN pct_minority <= 0.30 THEN 'low(<30%)'
        WHEN pct_minority <= 0.60 THEN 'mid(30-60%)'
        WHEN pct_minority <= 1.01 THEN 'high(>60%)'
    END AS minority_tier
FROM ecommerce_events e JOIN user_location l USING (user_id)
