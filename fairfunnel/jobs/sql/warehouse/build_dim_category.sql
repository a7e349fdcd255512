-- The category tree.
-- uses: category_paths
-- omits: category_id, parent_id
SELECT parts[-1] AS name, len(parts)::SMALLINT AS level, full_path,
    if(len(parts) > 1, array_to_string(parts[:-2], '.'), NULL) AS parent_path,
    (SELECT min(category_id) FROM coded_events WHERE category_code = full_path) AS source_category_id
FROM (SELECT full_path, string_split(full_path, '.') AS parts FROM category_paths)
