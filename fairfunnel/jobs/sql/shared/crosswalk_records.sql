-- One row per ZIP and county in a response.
-- uses: documents_received
SELECT response_id, position::INTEGER AS position, data_year, record ->> 'zip' AS zip, record ->> 'geoid' AS geoid,
    record ->> 'city' AS city, record ->> 'state' AS state, try_cast(record ->> 'res_ratio' AS DOUBLE) AS res_ratio,
    fetched_at
FROM (
    SELECT response_id, data_year, fetched_at, unnest(results) AS record, generate_subscripts(results, 1) AS position
    FROM (SELECT *, json_extract(document, '$.data.results[*]') AS results FROM documents_received
        WHERE feed = 'crosswalk')
)
WHERE json_type(record) = 'OBJECT'
