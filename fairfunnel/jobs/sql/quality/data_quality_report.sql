-- The figures and ranking of the fourteen checks.
-- uses: gaps, pairs
-- omits: table_name, column_name, description, remediation
WITH products AS (
    SELECT count(DISTINCT category_code) AS codes, count(DISTINCT brand) AS brands
    FROM ecommerce_events WHERE product_id IS NOT NULL GROUP BY product_id
), measured (rule_no, dimension, severity, n_violations, n_total) AS (
    SELECT 1, 'Completeness', 'High', count(*) - count(category_code), count(*) FROM ecommerce_events
    UNION ALL SELECT 2, 'Completeness', 'Medium', count(*) - count(brand), count(*) FROM ecommerce_events
    UNION ALL SELECT 3, 'Completeness', 'High', count(*) - count(nullif(user_session, '')), count(*)
        FROM ecommerce_events
    UNION ALL SELECT 4, 'Uniqueness / Idempotency', 'High',
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM ecommerce_events)), count(*)
        FROM ecommerce_events
    UNION ALL SELECT 5, 'Uniqueness / Idempotency', 'Medium', count(*) FILTER (gap < 1000000), count(*) FROM gaps
    UNION ALL SELECT 6, 'Validity', 'Critical',
        count(*) - count(*) FILTER (event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')), count(*)
        FROM ecommerce_events
    UNION ALL SELECT 7, 'Validity', 'Critical', count(*) FILTER (price < 0), count(*) FROM ecommerce_events
    UNION ALL SELECT 8, 'Validity', 'High', count(*) FILTER (price = 0), count(*) FROM ecommerce_events
    UNION ALL SELECT 9, 'Timeliness', 'Medium',
        count(*) FILTER (event_time > TIMESTAMPTZ '2025-01-13 00:00:00+00'), count(*) FROM ecommerce_events
    UNION ALL SELECT 10, 'Validity', 'Low',
        count(*) FILTER (NOT regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+)+')), count(category_code)
        FROM ecommerce_events
    UNION ALL SELECT 11, 'Consistency', 'High', count(*) FILTER (codes > 1), count(*) FROM products
    UNION ALL SELECT 12, 'Consistency', 'Medium', count(*) FILTER (brands > 1), count(*) FROM products
    UNION ALL SELECT 13, 'Accuracy (Fairness)', 'Critical',
        count(*) FILTER (event_type = 'view' AND pct_minority > 0.5), count(*) FROM pairs
    UNION ALL SELECT 14, 'Consistency', 'Medium',
        count(*) - count(*) FILTER (user_id IN (SELECT user_id FROM user_location)), count(*) FROM ecommerce_events
)
SELECT rule_no,
    row_number() OVER (ORDER BY list_position(['Critical', 'High', 'Medium', 'Low'], severity), pct DESC, rule_no)
        ::INTEGER AS position,
    dimension, severity, n_violations, n_total, pct
FROM (SELECT *, coalesce(round_even(1000000 * n_violations / nullif(n_total, 0), 0) / 10000, 0) AS pct FROM measured)
