-- The price rows that late events change.
-- uses: price_runs
SELECT product_id, valid_from,
    CASE WHEN count(*) = 2 THEN 'update' WHEN min(edition) = 'merged' THEN 'insert' ELSE 'delete' END AS action,
    first(price ORDER BY edition) AS price, first(valid_to ORDER BY edition) AS valid_to
FROM price_runs r GROUP BY product_id, valid_from
HAVING count(DISTINCT (r.price, r.valid_to)) = count(*)
