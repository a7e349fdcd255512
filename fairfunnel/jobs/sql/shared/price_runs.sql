-- Price intervals, from all events ('merged') and from the punctual ones ('stored').
WITH instants AS (
    SELECT edition, product_id, event_time, max(price) AS price
    FROM (SELECT *, unnest(['stored', 'merged']) AS edition FROM ecommerce_events)
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price >= 0
      AND (edition = 'merged' OR epoch_us(received_at) - epoch_us(event_time) <= 600000000)
    GROUP BY ALL
), changes AS (
    SELECT * FROM instants
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY edition, product_id ORDER BY event_time)
)
SELECT edition, product_id, price, event_time AS valid_from,
    lead(event_time) OVER (PARTITION BY edition, product_id ORDER BY event_time) AS valid_to
FROM changes
