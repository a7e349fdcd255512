-- Address intervals, from all changes ('merged') and from those received before the last batch ('stored').
-- uses: addresses
WITH instants AS (
    SELECT edition, user_id, changed_at, arg_max(zip5, change_id) AS zip5
    FROM (SELECT *, unnest(['stored', 'merged']) AS edition FROM addresses)
    WHERE edition = 'merged' OR received_at < TIMESTAMPTZ '2024-12-16 00:00:00+00'
    GROUP BY ALL
), moves AS (
    SELECT * FROM instants
    QUALIFY zip5 IS DISTINCT FROM lag(zip5) OVER (PARTITION BY edition, user_id ORDER BY changed_at)
)
SELECT edition, user_id, zip5, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY edition, user_id ORDER BY changed_at) AS valid_to
FROM moves
