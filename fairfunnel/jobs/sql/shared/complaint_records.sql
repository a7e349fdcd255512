-- One row per complaint in a response.
-- uses: documents_received
SELECT response_id, position::INTEGER AS position, hit -> '_source' AS record
FROM (
    SELECT response_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS position
    FROM (SELECT response_id, json_extract(document, '$.hits.hits[*]') AS hits FROM documents_received
        WHERE feed = 'complaints')
)
WHERE json_type(hit, '$._source') = 'OBJECT'
