-- Each user's latest valid ZIP code.
-- uses: addresses
SELECT user_id, first(zip5 ORDER BY changed_at DESC, change_id DESC) AS zip5 FROM addresses GROUP BY user_id
