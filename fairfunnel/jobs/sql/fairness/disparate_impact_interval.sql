-- The point estimate that the bootstrap interval surrounds.
-- uses: cohorts
-- omits: ci_low, ci_high
SELECT n_users, purchases_high * nullif(views_low, 0) / nullif(views_high * purchases_low, 0) AS di_ratio
FROM (
    SELECT count(DISTINCT user_id) AS n_users,
        count(*) FILTER (high AND event_type = 'view') AS views_high,
        count(*) FILTER (high AND event_type = 'purchase') AS purchases_high,
        count(*) FILTER (NOT high AND event_type = 'view') AS views_low,
        count(*) FILTER (NOT high AND event_type = 'purchase') AS purchases_low
    FROM ecommerce_events JOIN cohorts USING (user_id) WHERE event_type IN ('view', 'purchase')
)
