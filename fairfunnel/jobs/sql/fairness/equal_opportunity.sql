-- How often each cohort's purchases had been recommended.
-- uses: cohorts
WITH bought AS (
    SELECT user_id, product_id, high, min(event_time) AS bought_at
    FROM ecommerce_events JOIN cohorts USING (user_id)
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT high, EXISTS (
        SELECT 1 FROM recommendation_log r
        WHERE r.user_id = b.user_id AND r.product_id = b.product_id AND r.rec_timestamp < b.bought_at
    ) AS recommended
    FROM bought b
)
SELECT count(*) FILTER (high) AS pairs_high, count(*) FILTER (high AND recommended) AS recommended_high,
    count(*) FILTER (NOT high) AS pairs_low, count(*) FILTER (NOT high AND recommended) AS recommended_low,
    recommended_high * pairs_low / nullif(pairs_high * recommended_low, 0) AS opportunity_ratio
FROM judged
