-- How often each type, brand and category code occurs.
SELECT column_name, value, count(*) AS n_events,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM ecommerce_events UNPIVOT (value FOR column_name IN (event_type, brand, category_code))
GROUP BY column_name, value
