-- Typed rows of the raw exports.
-- uses: export_rows
SELECT * FROM export_rows
