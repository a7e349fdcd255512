-- Every user of the events, the overlay or the account feed.
SELECT user_id FROM (
    SELECT user_id FROM ecommerce_events
    UNION SELECT user_id FROM user_location
    UNION SELECT user_id FROM account_changes
) WHERE user_id IS NOT NULL
