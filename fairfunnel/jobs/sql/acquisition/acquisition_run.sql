-- The sizes of the acquired tables.
-- uses: export_rows, complaint_records, census_records, crosswalk_records
SELECT 'ecommerce_events' AS output_name, least(count(*), 500000) AS n_rows FROM export_rows
UNION ALL SELECT 'zip_reference', count(*) FROM zip_reference
UNION ALL SELECT 'complaints', count(*) FROM complaint_records
UNION ALL SELECT 'census', count(*) FROM census_records
UNION ALL SELECT 'crosswalk', count(*) FROM crosswalk_records
