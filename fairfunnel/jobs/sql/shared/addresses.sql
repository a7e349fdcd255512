-- The account changes that state a valid ZIP code.
SELECT *, lpad(digits, 5, '0') AS zip5
FROM (SELECT *, regexp_replace(trim(zip, ' '), '-[0-9]{4}$', '') AS digits FROM account_changes)
WHERE regexp_full_match(digits, '[0-9]{3,5}')
