-- The four metrics of each week in which a model was live or had facts, and what blocks it.
-- uses: attributed_facts, fairness_scorecard
WITH weeks AS (
    SELECT model_version_id, week_start FROM attributed_facts WHERE event_type IN ('view', 'purchase')
    UNION
    SELECT model_version_id, monday::DATE
    FROM (
        SELECT *, unnest(
            range(date_trunc('week', deployed_at AT TIME ZONE 'UTC'), TIMESTAMP '2025-01-13', INTERVAL 7 DAY)
        ) AS monday
        FROM model_versions
    )
    WHERE retired_at IS NULL OR retired_at > greatest(deployed_at, monday AT TIME ZONE 'UTC')
), judged AS (
    SELECT model_version_id, week_start,
        max(metric_value) FILTER (metric_type = 'disparate_impact_v2p') AS disparate_impact_v2p,
        max(metric_value) FILTER (metric_type = 'price_exposure_ratio') AS price_exposure_ratio,
        max(metric_value) FILTER (metric_type = 'exposure_kl_div') AS exposure_kl_div,
        max(metric_value) FILTER (metric_type = 'equal_opportunity') AS equal_opportunity,
        coalesce(list(metric_type) FILTER (passed), []) AS cleared
    FROM weeks LEFT JOIN fairness_scorecard USING (model_version_id, week_start)
    GROUP BY ALL
)
SELECT * EXCLUDE (cleared),
    [kind FOR kind IN ['disparate_impact_v2p', 'equal_opportunity', 'exposure_kl_div', 'price_exposure_ratio']
        IF NOT list_contains(cleared, kind)] AS causes,
    bool_or(len(cleared) < 4) OVER (PARTITION BY model_version_id) AS blocked
FROM judged
