-- Event-location pairs with their three cohort labels.
-- uses: pairs
SELECT event_time, event_type, product_id, user_id, user_session, price, zip, pct_minority, minority_tier,
    CASE WHEN pct_minority < 0.30 THEN 0 WHEN pct_minority < 0.60 THEN 1 WHEN pct_minority >= 0.60 THEN 2 END
        AS tier_index,
    if(pct_minority > 0.5, 'high', 'low') AS cohort
FROM pairs
