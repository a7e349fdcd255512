-- The yearly census table.
-- uses: census
SELECT zip5, year, total_pop, median_hh_income, pct_white, pct_black, pct_hispanic FROM census
