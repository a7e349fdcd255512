-- Where the rows of each arrival week go.
-- uses: facts
WITH arrivals AS (
    SELECT received_at, 'received' AS kind FROM ecommerce_events
    UNION ALL SELECT received_at, 'valid' FROM valid_events
    UNION ALL SELECT received_at, 'fact' FROM facts
)
SELECT date_trunc('week', received_at AT TIME ZONE 'UTC')::DATE AS batch_week,
    count(*) FILTER (kind = 'received') AS n_received,
    n_received - count(*) FILTER (kind = 'valid') AS n_rejected,
    count(*) FILTER (kind = 'valid') - count(*) FILTER (kind = 'fact') AS n_duplicates,
    count(*) FILTER (kind = 'fact') AS n_inserted,
    sum(n_inserted) OVER (ORDER BY batch_week)::BIGINT AS n_facts_after
FROM arrivals GROUP BY batch_week
