-- The keys of each growing table after each of three loads, and how many were gained and lost.
-- uses: valid_events
WITH loads (load_no, until) AS (
    VALUES (0, TIMESTAMPTZ '2024-12-30 00:00:00+00'), (1, TIMESTAMPTZ '2025-01-06 00:00:00+00'),
        (2, TIMESTAMPTZ 'infinity')
), seen AS (
    FROM ecommerce_events JOIN loads ON received_at < until
), paths AS (
    SELECT DISTINCT load_no, string_split(category_code, '.') AS segments
    FROM seen WHERE regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+){1,4}')
), price_starts AS (
    FROM (
        SELECT load_no, product_id, event_time, max(price) AS price FROM seen
        WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price >= 0 GROUP BY ALL
    )
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY load_no, product_id ORDER BY event_time)
), keys (load_no, table_name, key) AS (
    SELECT load_no, 'fact_event', concat_ws('|', epoch_us(event_time), user_session, product_id, event_type)
        FROM valid_events JOIN loads ON received_at < until
    UNION SELECT load_no, 'dim_session', user_session FROM valid_events JOIN loads ON received_at < until
    UNION SELECT load_no, 'product', product_id::VARCHAR FROM seen
    UNION SELECT load_no, 'dim_brand', brand FROM seen
    UNION SELECT load_no, 'user', user_id::VARCHAR FROM seen
    UNION SELECT unnest([0, 1, 2]), 'user', user_id::VARCHAR FROM user_location
    UNION SELECT load_no, 'user', user_id::VARCHAR FROM account_changes JOIN loads ON received_at < until
    UNION SELECT load_no, 'dim_category', 'unmapped' FROM loads
    UNION SELECT load_no, 'dim_category', array_to_string(segments[:level], '.')
        FROM (SELECT *, generate_subscripts(segments, 1) AS level FROM paths)
    UNION SELECT load_no, 'product_price_history', product_id || '|' || epoch_us(event_time) FROM price_starts
), spans AS (
    SELECT table_name, list(load_no) AS loads_with FROM keys WHERE key IS NOT NULL GROUP BY table_name, key
)
SELECT load_no, table_name, count(*) FILTER (list_contains(loads_with, load_no)) AS n_rows,
    count(*) FILTER (list_contains(loads_with, load_no) AND NOT list_contains(loads_with, load_no - 1)) AS n_added,
    count(*) FILTER (list_contains(loads_with, load_no - 1) AND NOT list_contains(loads_with, load_no)) AS n_removed
FROM (
    SELECT load_no,
        unnest(['fact_event', 'dim_session', 'product', 'dim_brand', 'user', 'dim_category', 'product_price_history'])
            AS table_name
    FROM loads
)
LEFT JOIN spans USING (table_name)
GROUP BY load_no, table_name
