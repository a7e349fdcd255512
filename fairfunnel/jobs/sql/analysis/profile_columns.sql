-- Completeness, cardinality and range of each column.
-- omits: dtype
WITH cells AS (
    SELECT 'ecommerce_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ecommerce_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_location', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_location) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *,
        CASE WHEN column_name IN ('product_id', 'category_id', 'price', 'user_id', 'pct_minority', 'median_income')
        THEN cell::DECIMAL(30, 3) END AS number
    FROM cells
)
SELECT table_name, column_name, count(typed.column_name) AS n_rows, n_rows - count(cell) AS n_null,
    if(n_rows = 0, 0, round_even(10000 * n_null / n_rows, 0) / 100) AS pct_null, count(DISTINCT cell) AS n_unique,
    min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value,
    round_even((sum(number) * 1000)::HUGEINT / (count(number) * 10), 0) / 100 AS mean_value
FROM information_schema.columns LEFT JOIN typed USING (table_name, column_name)
WHERE table_name IN ('ecommerce_events', 'user_location')
GROUP BY table_name, column_name
