-- Each unbroken series of runs at which an event or recommendation failed a rule.
-- omits: violation_id
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-12-02', TIMESTAMP '2025-01-13', INTERVAL 14 DAY))
        AT TIME ZONE 'UTC' AS run_at
), event_verdicts AS (
    SELECT run_at, 'ecommerce_events' AS table_name,
        concat(epoch_us(event_time), '|', user_session, '|', product_id, '|', event_type) AS row_pk,
        category_code IS NULL AS null_category, brand IS NULL AS null_brand,
        coalesce(user_session, '') = '' AS empty_session,
        coalesce(event_type, '') NOT IN ('view', 'cart', 'remove_from_cart', 'purchase') AS invalid_type,
        price < 0 AS negative_price, price = 0 AS zero_price, event_time > run_at AS future_time,
        user_id IS NOT NULL AND coalesce(known_from > run_at, true) AS unknown_user
    FROM ecommerce_events JOIN runs ON received_at <= run_at
    LEFT JOIN (SELECT user_id, min(received_at) AS known_from FROM account_changes GROUP BY ALL) USING (user_id)
), recommendation_verdicts AS (
    SELECT run_at, 'recommendation_log' AS table_name, rec_id::VARCHAR AS row_pk,
        rank NOT BETWEEN 1 AND 200 AS rank_range,
        session_uuid IS NOT NULL AND coalesce(known_from > run_at, true) AS unknown_session
    FROM recommendation_log JOIN runs ON rec_timestamp <= run_at
    LEFT JOIN (SELECT lower(user_session) AS known, min(received_at) AS known_from FROM ecommerce_events GROUP BY ALL)
        ON known = lower(session_uuid)
), failures AS (
    SELECT DISTINCT run_at, rule_name, table_name, row_pk FROM (
        FROM (UNPIVOT event_verdicts ON COLUMNS(* EXCLUDE (run_at, table_name, row_pk)) INTO NAME rule_name VALUE fails)
        UNION ALL
        FROM (UNPIVOT recommendation_verdicts ON rank_range, unknown_session INTO NAME rule_name VALUE fails)
    ) WHERE fails
)
SELECT rule_name, table_name, row_pk, min(run_at) AS captured_at,
    if(max(run_at) < (SELECT max(run_at) FROM runs), max(run_at) + INTERVAL 336 HOUR, NULL) AS resolved_at
FROM (
    SELECT *, epoch(run_at) - 14 * 86400 * row_number() OVER (PARTITION BY rule_name, row_pk ORDER BY run_at) AS series
    FROM failures
)
GROUP BY rule_name, table_name, row_pk, series
