-- One row per stay at an address.
-- uses: address_runs
-- omits: address_id
SELECT user_id, zip5, valid_from, valid_to, valid_to IS NULL AS is_current FROM address_runs WHERE edition = 'merged'
