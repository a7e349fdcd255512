-- The history after quarantine, deduplication and debouncing, with master attributes.
-- uses: screened_events, master
WITH deduplicated AS (
    SELECT event_time, event_type, product_id, user_id, lower(user_session) AS user_session, price
    FROM screened_events WHERE reasons = ''
    QUALIFY row_number() OVER (
        PARTITION BY event_time, lower(user_session), product_id, event_type ORDER BY received_at, user_id, price
    ) = 1
)
SELECT d.*, brand, coalesce(category_code, 'unmapped') AS category_code
FROM deduplicated d LEFT JOIN master USING (product_id)
QUALIFY coalesce(epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
    PARTITION BY user_id, product_id, event_type ORDER BY event_time, user_session
) > 2000000, true)
