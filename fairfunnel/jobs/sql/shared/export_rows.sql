-- The typed fields of every data line of the exports.
WITH split AS (
    SELECT file_name, line_no, [
        if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field)
        FOR field IN [
            if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
    ] AS f
    FROM event_file_lines
    WHERE line_no > 1 AND trim(line, ' ') <> ''
)
SELECT file_name, line_no,
    try_strptime(regexp_extract(f[1], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC$'), '%Y-%m-%d %H:%M:%S UTC')
        AT TIME ZONE 'UTC' AS event_time,
    f[2] AS event_type,
    try_cast(regexp_extract(f[3], '^-?\d+$') AS BIGINT) AS product_id,
    try_cast(regexp_extract(f[4], '^-?\d+$') AS BIGINT) AS category_id,
    f[5] AS category_code,
    f[6] AS brand,
    try_cast(regexp_extract(f[7], '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2)) AS price,
    try_cast(regexp_extract(f[8], '^-?\d+$') AS BIGINT) AS user_id,
    f[9] AS user_session
FROM split
