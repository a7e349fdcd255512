-- Disparate impact between pairs above and at or below half minority share.
-- uses: pairs
WITH counts AS (
    SELECT
        count(*) FILTER (high AND event_type = 'view') AS views_high,
        count(*) FILTER (high AND event_type = 'purchase') AS purchases_high,
        count(*) FILTER (NOT high AND event_type = 'view') AS views_low,
        count(*) FILTER (NOT high AND event_type = 'purchase') AS purchases_low
    FROM (SELECT event_type, coalesce(pct_minority > 0.5, false) AS high FROM pairs)
), fraction AS (
    SELECT *, if(views_high = 0, 0, purchases_high * views_low) AS above,
        if(views_low = 0 OR purchases_low = 0, NULL, purchases_low * greatest(views_high, 1)) AS below
    FROM counts
)
SELECT * EXCLUDE (above, below), round_even(1000 * above / below, 0) / 1000 AS di_ratio,
    round_even(100 * (below - above) / below, 0) + 0 AS shortfall_pct, di_ratio >= 0.8 AS passed
FROM fraction
