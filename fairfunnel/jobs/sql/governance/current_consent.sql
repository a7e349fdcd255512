-- Each user's latest answer per consent type.
SELECT user_id, consent_type, granted, ts AS decided_at, source, consent_id
FROM consent_log WHERE ts <= TIMESTAMPTZ '2025-01-13 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY user_id, consent_type ORDER BY ts DESC, consent_id DESC) = 1
