-- One row per area in a response; is_latest marks the last usable response of its year.
-- uses: documents_received
WITH grids AS (
    SELECT response_id, data_year, try_cast(document AS VARCHAR[][]) AS grid,
        row_number() OVER (PARTITION BY data_year ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_latest
    FROM documents_received
    WHERE feed = 'census' AND json_type(document) = 'ARRAY' AND list_has_all(['ARRAY'], json_type(document, '$[*]'))
)
SELECT response_id, position::INTEGER AS position, data_year,
    cells[list_position(header, 'zip code tabulation area')] AS zcta,
    cells[list_position(header, 'NAME')] AS area_name,
    cells[list_position(header, 'B01003_001E')] AS total_pop,
    cells[list_position(header, 'B19013_001E')] AS median_hh_income,
    cells[list_position(header, 'B02001_002E')] AS n_white,
    cells[list_position(header, 'B02001_003E')] AS n_black,
    cells[list_position(header, 'B03003_003E')] AS n_hispanic,
    is_latest
FROM (SELECT * EXCLUDE (grid), grid[1] AS header, unnest(grid) AS cells, generate_subscripts(grid, 1) - 1 AS position
    FROM grids)
WHERE position > 0
