-- One cohort per located user.
SELECT user_id, coalesce(max(pct_minority) > 0.5, false) AS high
FROM user_location
GROUP BY user_id
