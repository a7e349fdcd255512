-- The successful responses whose body is valid JSON.
SELECT * EXCLUDE (body), try_cast(body AS JSON) AS document
FROM api_responses
WHERE http_status = 200 AND json_valid(body)
