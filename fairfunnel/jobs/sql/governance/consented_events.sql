-- The events of users whose consent to personalisation stands.
SELECT * FROM ecommerce_events
WHERE user_id IN (
    SELECT user_id FROM consent_log
    WHERE consent_type = 'personalised_recs' AND ts <= TIMESTAMPTZ '2025-01-13 00:00:00+00'
    GROUP BY user_id HAVING first(granted ORDER BY ts DESC, consent_id DESC)
)
