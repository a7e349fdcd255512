-- The address rows that the last batch changes.
-- uses: address_runs
SELECT user_id, valid_from,
    CASE WHEN count(*) = 2 THEN 'update' WHEN min(edition) = 'merged' THEN 'insert' ELSE 'delete' END AS action,
    first(zip5 ORDER BY edition) AS zip5, first(valid_to ORDER BY edition) AS valid_to
FROM address_runs r GROUP BY user_id, valid_from
HAVING count(DISTINCT (r.zip5, r.valid_to)) = count(*)
