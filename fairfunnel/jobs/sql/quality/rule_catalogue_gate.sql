-- The standard rules per arrival day.
WITH tested AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, unnest([
        {rule_name: 'null_category', severity: 'High', allowed: 30.0, broken: category_code IS NULL},
        {rule_name: 'null_brand', severity: 'Medium', allowed: 15.0, broken: brand IS NULL},
        {rule_name: 'empty_session', severity: 'High', allowed: 0.1, broken: user_session IS NULL OR user_session = ''},
        {rule_name: 'invalid_type', severity: 'Critical', allowed: 0.0,
            broken: event_type IS NULL OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')},
        {rule_name: 'negative_price', severity: 'Critical', allowed: 0.0, broken: price < 0},
        {rule_name: 'zero_price', severity: 'High', allowed: 0.2, broken: price = 0},
        {rule_name: 'future_time', severity: 'Medium', allowed: 0.0,
            broken: event_time > TIMESTAMPTZ '2025-01-13 00:00:00+00'}
    ], recursive := true)
    FROM ecommerce_events
)
SELECT day, rule_name, severity, allowed::DOUBLE AS threshold, count(*) AS n_total,
    count(*) FILTER (broken) AS n_violations,
    100 * n_violations / n_total AS pct, 100 * n_violations <= allowed * n_total AS passed
FROM tested GROUP BY day, rule_name, severity, allowed
