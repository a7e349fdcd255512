-- Disparate impact within deciles of the viewed price.
-- uses: cohorts
WITH priced AS (
    SELECT event_type, price, high FROM ecommerce_events JOIN cohorts USING (user_id)
    WHERE event_type IN ('view', 'purchase') AND price > 0
), deciles AS (
    SELECT [prices[(len(prices) * k + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT list(price ORDER BY price) AS prices FROM priced WHERE event_type = 'view')
)
SELECT (1 + len([cut FOR cut IN cuts IF cut < price]))::INTEGER AS band, min(price) AS min_price,
    max(price) AS max_price,
    count(*) FILTER (high AND event_type = 'view') AS views_high,
    count(*) FILTER (high AND event_type = 'purchase') AS purchases_high,
    count(*) FILTER (NOT high AND event_type = 'view') AS views_low,
    count(*) FILTER (NOT high AND event_type = 'purchase') AS purchases_low,
    purchases_high * nullif(views_low, 0) / nullif(views_high * purchases_low, 0) AS di_ratio
FROM (SELECT *, (SELECT cuts FROM deciles) AS cuts FROM priced) GROUP BY band
