-- One row per ZIP and county of every usable response.
-- uses: crosswalk_records
SELECT * EXCLUDE (fetched_at) FROM crosswalk_records
