-- Each recent day's arrivals, held against the dependencies and majority values of the events before.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id,
        if(received_at >= TIMESTAMPTZ '2024-12-16 00:00:00+00', timezone('UTC', received_at)::DATE, NULL) AS day,
        COLUMNS(* EXCLUDE (received_at))::VARCHAR
    FROM ecommerce_events
), cells AS (
    UNPIVOT numbered ON COLUMNS(* EXCLUDE (id, day)) INTO NAME name VALUE value
), pairs AS (
    SELECT a.name AS determinant, b.name AS dependent, a.day, a.value AS key, b.value, count(*) AS n
    FROM cells a JOIN cells b ON a.id = b.id AND a.name <> b.name
    GROUP BY ALL
), history AS (
    SELECT determinant, dependent, key, sum(n) AS n_rows, max(n) AS n_kept,
        if(2 * max(n) > sum(n), arg_max(value, n), NULL) AS settled
    FROM pairs WHERE day IS NULL
    GROUP BY determinant, dependent, key
), rules AS (
    SELECT determinant, dependent, sum(n_rows - n_kept) / sum(n_rows) AS usual_error_rate
    FROM history GROUP BY ALL
    HAVING 20 * sum(n_rows - n_kept) <= sum(n_rows) AND sum(n_rows) >= 2 * count(*)
), daily AS (
    SELECT determinant, dependent, day, sum(n)::BIGINT AS n_rows,
        sum(if(settled IS NULL, n, 0))::BIGINT AS n_unsettled, sum(if(value <> settled, n, 0))::BIGINT AS n_violations
    FROM pairs LEFT JOIN history USING (determinant, dependent, key)
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT daily.*, n_violations / nullif(n_rows - n_unsettled, 0) AS error_rate, usual_error_rate,
    20 * n_violations > n_rows - n_unsettled AND n_rows - n_unsettled >= 20 AS broken
FROM daily JOIN rules USING (determinant, dependent)
