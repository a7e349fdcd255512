-- The pseudonymous user master.
-- uses: known_users, homes
WITH profiles AS (
    SELECT user_id, email FROM account_changes WHERE change_type IN ('signup', 'update')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
), hashes AS (
    SELECT user_id, sha256(lower(email)) AS email_hash FROM profiles
    WHERE regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
    QUALIFY row_number() OVER (PARTITION BY email_hash ORDER BY user_id) = 1
), signups AS (
    SELECT user_id, min(changed_at AT TIME ZONE 'UTC')::DATE AS signup_date
    FROM account_changes WHERE change_type = 'signup' GROUP BY user_id
)
SELECT user_id, email_hash, signup_date, zip5 AS current_zip5
FROM known_users LEFT JOIN hashes USING (user_id) LEFT JOIN signups USING (user_id) LEFT JOIN homes USING (user_id)
