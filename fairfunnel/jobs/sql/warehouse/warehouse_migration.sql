-- The sizes of the core warehouse tables.
-- uses: facts, known_users, category_paths, price_runs
SELECT 'fact_event' AS table_name, count(*) AS n_rows FROM facts
UNION ALL SELECT 'dim_session', count(DISTINCT user_session) FROM facts
UNION ALL SELECT 'dim_event_type', 4
UNION ALL SELECT 'dim_brand', count(DISTINCT brand) FROM ecommerce_events
UNION ALL SELECT 'product', count(DISTINCT product_id) FROM ecommerce_events
UNION ALL SELECT 'user', count(*) FROM known_users
UNION ALL SELECT 'dim_category', count(*) FROM category_paths
UNION ALL SELECT 'product_price_history', count(*) FROM price_runs WHERE edition = 'merged'
