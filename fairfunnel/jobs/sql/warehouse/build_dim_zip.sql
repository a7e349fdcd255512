-- One city and state per five-digit ZIP code.
SELECT lpad(digits, 5, '0') AS zip5, city, state_code
FROM (SELECT *, regexp_replace(trim(zip, ' '), '-[0-9]{4}$', '') AS digits FROM zip_reference)
WHERE regexp_full_match(digits, '[0-9]{3,5}') AND city IS NOT NULL AND length(state_code) = 2
QUALIFY row_number() OVER (PARTITION BY zip5 ORDER BY city, state_code) = 1
