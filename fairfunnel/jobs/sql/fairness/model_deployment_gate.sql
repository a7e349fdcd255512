-- Each model's deployed, failed and unmeasured weeks.
-- uses: model_weeks
WITH calendar AS (
    SELECT model_version_id, deployed_at, retired_at, unnest(range(
        date_trunc('week', deployed_at AT TIME ZONE 'UTC'), TIMESTAMP '2025-01-13', INTERVAL 7 DAY
    )) AS monday
    FROM model_versions
), live AS (
    SELECT model_version_id, monday::DATE AS week_start FROM calendar
    WHERE retired_at IS NULL OR greatest(monday AT TIME ZONE 'UTC', deployed_at) < retired_at
)
SELECT model_version_id, version_string, count(live.week_start) AS n_weeks,
    count(*) FILTER (metric_value < 0.85) AS n_failed, n_weeks - count(metric_value) AS n_missing,
    n_failed + n_missing > 0 AS blocked
FROM model_versions LEFT JOIN live USING (model_version_id) LEFT JOIN model_weeks USING (model_version_id, week_start)
GROUP BY model_version_id, version_string
