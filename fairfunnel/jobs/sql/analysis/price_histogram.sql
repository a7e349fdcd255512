-- Sixty equal bins over the trimmed prices of the low and the high tier.
-- uses: trimmed_views
WITH ranges AS (
    SELECT minority_tier, count(*) AS n,
        min(price) - if(min(price) = max(price), 0.5, 0) AS low,
        max(price) + if(min(price) = max(price), 0.5, 0) AS high
    FROM trimmed_views WHERE minority_tier <> 'mid(30-60%)' GROUP BY minority_tier
), counted AS (
    SELECT b.*, (
        SELECT count(*) FROM trimmed_views v
        WHERE v.minority_tier = b.minority_tier AND (price - low) * 60 >= (high - low) * (bin - 1)
          AND ((price - low) * 60 < (high - low) * bin OR bin = 60)
    ) AS n_views
    FROM (SELECT *, unnest(range(1, 61))::INTEGER AS bin FROM ranges) b
)
SELECT minority_tier, bin, low + (high - low) * (bin - 1) / 60 AS bin_low, low + (high - low) * bin / 60 AS bin_high,
    n_views, n_views / (n * (high - low) / 60) AS density
FROM counted
