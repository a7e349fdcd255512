-- One row per complaint record.
-- uses: complaint_records
SELECT response_id, position, record ->> 'complaint_id' AS complaint_id, record ->> 'date_received' AS date_received,
    record ->> 'product' AS product, record ->> 'issue' AS issue, record ->> 'company' AS company,
    record ->> 'state' AS state, record ->> 'zip_code' AS zip_code, record ->> 'narrative' AS narrative
FROM complaint_records
