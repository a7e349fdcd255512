-- Every node of the tree that the events' codes span.
-- uses: coded_events
SELECT array_to_string(string_split(category_code, '.')[:depth], '.') AS full_path
FROM (SELECT DISTINCT category_code, unnest([1, 2, 3, 4, 5]) AS depth FROM coded_events)
UNION SELECT 'unmapped'
