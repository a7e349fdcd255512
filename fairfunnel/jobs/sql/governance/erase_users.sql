-- The rows that an erasure removes from each table.
-- uses: owned_rows
SELECT erasable AS table_name, count(owned_rows.table_name) AS n_before,
    count(*) FILTER (user_id IN (SELECT user_id FROM account_changes WHERE change_type = 'erase_request')) AS n_erased,
    count(owned_rows.table_name) FILTER (
        (user_id IN (SELECT user_id FROM account_changes WHERE change_type = 'erase_request')) IS NOT TRUE
    ) AS n_after
FROM unnest(['ecommerce_events', 'user_location', 'account_changes', 'recommendation_log', 'feature_log']) t (erasable)
LEFT JOIN owned_rows ON owned_rows.table_name = erasable
GROUP BY erasable
