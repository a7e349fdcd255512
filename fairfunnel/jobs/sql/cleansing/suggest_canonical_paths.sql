-- DuckDB counts edits in bytes. Paths are ASCII, so any other character of a code can stand as a question mark.
WITH paths AS (
    SELECT DISTINCT unnest([array_to_string(parts[:depth], '.') FOR depth IN range(1, len(parts) + 1)]) AS path
    FROM (
        SELECT string_split(category_code, '.') AS parts FROM product_catalogue
        WHERE regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+){1,4}')
    )
), queue AS (
    SELECT category_code, count(*) AS n_events
    FROM ecommerce_events ANTI JOIN paths ON category_code = path
    WHERE category_code IS NOT NULL
    GROUP BY ALL
), near AS (
    SELECT category_code, path, levenshtein(regexp_replace(category_code, '[^\x00-\x7F]', '?', 'g'), path) AS edits,
        rank() OVER (PARTITION BY category_code ORDER BY edits) = 1 AS is_nearest
    FROM queue, paths
    WHERE edits <= 3
)
SELECT category_code, n_events, count(path) AS n_candidates, min(path) FILTER (is_nearest) AS suggested_path,
    min(edits)::INTEGER AS distance, count(*) FILTER (is_nearest) > 1 AS ambiguous
FROM queue LEFT JOIN near USING (category_code)
GROUP BY category_code, n_events
