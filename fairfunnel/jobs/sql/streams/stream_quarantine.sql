-- The routed events per status and reasons.
-- uses: screened_events
SELECT if(reasons = '', 'accepted', 'rejected') AS status, reasons, count(*) AS n_events FROM screened_events
GROUP BY ALL
