-- Four fairness metrics per model and week, each against its threshold.
-- uses: model_weeks
WITH views AS (
    SELECT model_version_id, week_start, high, (price * 100)::BIGINT AS cents FROM attributed_facts
    WHERE event_type = 'view'
), binned AS (
    SELECT *, least(59, 60 * cents // (
        SELECT list(cents ORDER BY cents)[(count(*) * 99 + 99) // 100] FROM views WHERE cents > 0
    )) AS bin
    FROM views WHERE cents > 0
), shares AS (
    SELECT model_version_id, week_start, count(*) FILTER (high) AS in_high, count(*) FILTER (NOT high) AS in_low,
        (in_high + 1) / (sum(in_high) OVER (PARTITION BY model_version_id, week_start) + 60) AS p,
        (in_low + 1) / (sum(in_low) OVER (PARTITION BY model_version_id, week_start) + 60) AS q
    FROM (SELECT *, unnest(range(60)) AS bin FROM (SELECT DISTINCT model_version_id, week_start FROM binned))
    LEFT JOIN binned USING (model_version_id, week_start, bin)
    GROUP BY model_version_id, week_start, bin
), chances AS (
    SELECT model_version_id, date_trunc('week', bought_at AT TIME ZONE 'UTC')::DATE AS week_start, high,
        bool_or(r.product_id = b.product_id AND rec_timestamp < bought_at) AS hit
    FROM (
        SELECT user_id, user_session, product_id, high, min(event_time) AS bought_at
        FROM facts JOIN cohorts USING (user_id) WHERE event_type = 'purchase' GROUP BY ALL
    ) b
    JOIN recommendation_log r ON r.user_id = b.user_id AND lower(r.session_uuid) = b.user_session
    GROUP BY model_version_id, b.user_id, user_session, b.product_id, high, bought_at
), metrics AS (
    SELECT model_version_id, week_start, metric_value, 'disparate_impact_v2p' AS metric_type, 0.85::DOUBLE AS threshold
    FROM model_weeks
    UNION ALL
    SELECT model_version_id, week_start, if(sum(in_high) * sum(in_low) > 0, sum(p * ln(p / q)), NULL),
        'exposure_kl_div', 0.10
    FROM shares GROUP BY model_version_id, week_start
    UNION ALL
    SELECT model_version_id, week_start, avg(cents) FILTER (high) / nullif(avg(cents) FILTER (NOT high), 0),
        'price_exposure_ratio', 1.15
    FROM views GROUP BY model_version_id, week_start
    UNION ALL
    SELECT model_version_id, week_start,
        count_if(high AND hit) * count_if(NOT high) / nullif(count_if(high) * count_if(hit AND NOT high), 0),
        'equal_opportunity', 0.85
    FROM chances GROUP BY model_version_id, week_start
)
SELECT model_version_id, week_start, metric_value, metric_type, 'minority>50' AS group_a, 'minority<=50' AS group_b,
    threshold, if(metric_type LIKE '%exposure%', metric_value <= threshold, metric_value >= threshold) AS passed
FROM metrics WHERE metric_value IS NOT NULL
