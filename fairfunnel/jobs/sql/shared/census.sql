-- Typed figures and percentage shares per ZIP code and year.
-- uses: census_records
WITH figures AS (
    SELECT zcta AS zip5, data_year AS year,
        try_cast(regexp_extract(COLUMNS('total_pop|median_hh_income|^n_.*'), '^[0-9]+$') AS INTEGER)
    FROM census_records
    WHERE is_latest AND data_year IS NOT NULL AND regexp_full_match(zcta, '[0-9]{5}')
    QUALIFY row_number() OVER (PARTITION BY data_year, zcta ORDER BY position) = 1
), shares AS (
    SELECT *,
        (n_white * 20000::BIGINT + total_pop) // nullif(total_pop * 2::BIGINT, 0) AS white,
        (n_black * 20000::BIGINT + total_pop) // nullif(total_pop * 2::BIGINT, 0) AS black,
        (n_hispanic * 20000::BIGINT + total_pop) // nullif(total_pop * 2::BIGINT, 0) AS hispanic
    FROM figures
)
SELECT *,
    (if(white <= 10000, white, NULL) * 0.01)::DECIMAL(5, 2) AS pct_white,
    (if(black <= 10000, black, NULL) * 0.01)::DECIMAL(5, 2) AS pct_black,
    (if(hispanic <= 10000, hispanic, NULL) * 0.01)::DECIMAL(5, 2) AS pct_hispanic
FROM shares
