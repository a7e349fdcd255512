-- The rows and time span of each export.
-- uses: export_rows
SELECT file_name, count(*) AS n_rows, count(*) - count(event_time) AS n_bad_times,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM export_rows
GROUP BY file_name
