-- Weekly disparate impact with cohorts from the census.
-- uses: facts, homes, census
SELECT date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week_start,
    count(*) FILTER (high AND event_type = 'view') AS views_high,
    count(*) FILTER (high AND event_type = 'purchase') AS purchases_high,
    count(*) FILTER (NOT high AND event_type = 'view') AS views_low,
    count(*) FILTER (NOT high AND event_type = 'purchase') AS purchases_low,
    purchases_high * nullif(views_low, 0) / nullif(views_high * purchases_low, 0) AS di_ratio
FROM (
    SELECT event_time, event_type, (n_black::BIGINT + n_hispanic) * 2 > total_pop AS high
    FROM (SELECT *, year(event_time AT TIME ZONE 'UTC') || '/' || zip5 AS area_year
        FROM facts JOIN homes USING (user_id))
    JOIN census ON area_year = census.year || '/' || census.zip5
    WHERE total_pop > 0 AND n_black >= 0 AND n_hispanic >= 0
)
GROUP BY week_start
