-- Each tier's viewed prices above zero and below its interpolated 99th percentile.
-- uses: pairs
WITH views AS (
    SELECT minority_tier, price FROM pairs
    WHERE event_type = 'view' AND price IS NOT NULL AND minority_tier IS NOT NULL
), sorted AS (
    SELECT minority_tier, list(price ORDER BY price) AS prices, (count(*) - 1) * 99 AS place
    FROM views GROUP BY minority_tier
), limits AS (
    SELECT minority_tier,
        prices[place // 100 + 1] * (100 - place % 100) + coalesce(prices[place // 100 + 2], 0) * (place % 100) AS cents
    FROM sorted
)
SELECT minority_tier, price FROM views JOIN limits USING (minority_tier) WHERE price > 0 AND price * 100 < cents
