-- Events that were delivered more than once.
SELECT * EXCLUDE (received_at), count(*) AS n_copies, min(received_at) AS first_received,
    max(received_at) AS last_received
FROM ecommerce_events GROUP BY ALL HAVING count(*) > 1
