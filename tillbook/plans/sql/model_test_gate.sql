-- The key tests of the three marts under both severities.
WITH marts(step, model_name, column_name) AS (
    VALUES
        (1, 'int_order_items', 'order_item_id'),
        (2, 'fct_orders', 'order_id'),
        (3, 'dim_customers', 'customer_id')
),
key_counts AS (
    SELECT step, id, count(*) AS uses
    FROM (
        SELECT 1 AS step, i.id
        FROM raw_items i
        LEFT JOIN raw_orders o ON o.id = i.order_id
        LEFT JOIN raw_products p ON p.sku = i.sku
        UNION ALL SELECT 2, id FROM raw_orders
        UNION ALL SELECT 3, id FROM raw_customers
    )
    GROUP BY ALL
),
tested AS (
    SELECT marts.*, 'not_null' AS check_name, coalesce(sum(uses) FILTER (id IS NULL), 0) AS found
    FROM marts LEFT JOIN key_counts USING (step) GROUP BY ALL
    UNION ALL
    SELECT marts.*, 'unique', count(id) FILTER (uses > 1)
    FROM marts LEFT JOIN key_counts USING (step) GROUP BY ALL
),
runs AS (
    SELECT *, unnest(['warn', 'error']) AS severity, min(step) FILTER (found > 0) OVER () AS blocker
    FROM tested
)
SELECT
    severity, model_name, column_name, check_name,
    if(severity = 'error' AND step > blocker, NULL, found)::BIGINT AS failures,
    CASE
        WHEN failures IS NULL THEN 'skipped'
        WHEN failures = 0 THEN 'pass'
        ELSE if(severity = 'warn', 'warn', 'fail')
    END AS status
FROM runs
