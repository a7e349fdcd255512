-- Weekly divergence of the cohorts' viewed prices over sixty shared bins.
-- uses: cohorts
WITH views AS (
    SELECT date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week_start, (price * 100)::BIGINT AS cents, high
    FROM ecommerce_events JOIN cohorts USING (user_id)
    WHERE event_type = 'view' AND event_time IS NOT NULL AND price > 0
), binned AS (
    SELECT *, least(59, 60 * cents // (SELECT list(cents ORDER BY cents)[(count(*) * 99 + 99) // 100] FROM views))
        AS bin
    FROM views
), shares AS (
    SELECT week_start, count(*) FILTER (high) AS in_high, count(*) FILTER (NOT high) AS in_low,
        (in_high + 1) / (sum(in_high) OVER (PARTITION BY week_start) + 60) AS p,
        (in_low + 1) / (sum(in_low) OVER (PARTITION BY week_start) + 60) AS q
    FROM (SELECT week_start, unnest(range(60)) AS bin FROM (SELECT DISTINCT week_start FROM views))
    LEFT JOIN binned USING (week_start, bin)
    GROUP BY week_start, bin
)
SELECT week_start, sum(in_high)::BIGINT AS n_high, sum(in_low)::BIGINT AS n_low,
    if(n_high > 0 AND n_low > 0, sum(p * ln(p / q)), NULL) AS kl_divergence
FROM shares GROUP BY week_start
