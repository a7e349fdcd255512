-- Purchase revenue at every level of the category tree.
-- uses: facts, master
WITH sales AS (
    SELECT price, string_split(coalesce(master.category_code, 'unmapped'), '.') AS parts
    FROM facts LEFT JOIN master USING (product_id) WHERE event_type = 'purchase'
)
SELECT if(depth = 0, '(all)', array_to_string(parts[:depth], '.')) AS category_path, depth::INTEGER AS level,
    count(*) AS n_purchases, sum(price)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, unnest(range(len(parts) + 1)) AS depth FROM sales)
GROUP BY ALL
