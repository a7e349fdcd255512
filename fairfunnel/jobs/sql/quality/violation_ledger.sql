-- Each unbroken series of runs at which an account failed a rule.
-- omits: violation_id
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-12-02', TIMESTAMP '2025-01-13', INTERVAL 14 DAY))
        AT TIME ZONE 'UTC' AS run_at
), accounts AS (
    SELECT run_at, user_id,
        coalesce(NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS email_format,
        coalesce(NOT regexp_full_match(zip, '[0-9]{5}'), false) AS zip5_format
    FROM account_changes JOIN runs ON received_at <= run_at
    WHERE change_type IN ('signup', 'update')
    QUALIFY row_number() OVER (PARTITION BY run_at, user_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT rule_name, user_id, run_at AS captured_at,
    min(run_at) FILTER (NOT fails) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS resolved_at
FROM accounts UNPIVOT (fails FOR rule_name IN (email_format, zip5_format))
WINDOW series AS (PARTITION BY rule_name, user_id ORDER BY run_at)
QUALIFY fails AND NOT lag(fails, 1, false) OVER series
