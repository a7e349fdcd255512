-- One row per census area of every usable response.
-- uses: census_records
SELECT * EXCLUDE (is_latest) FROM census_records
