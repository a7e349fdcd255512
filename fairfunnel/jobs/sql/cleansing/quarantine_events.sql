-- Every event with its status and reasons.
-- uses: screened_events
SELECT event_time, event_type, product_id, user_id, user_session, price,
    if(reasons = '', 'accepted', 'rejected') AS status, reasons
FROM screened_events
