-- Each model is skipped if a tested source that feeds it has a null or repeated id.
WITH failing AS (
    SELECT 'raw_customers' AS name FROM raw_customers HAVING count(*) > count(DISTINCT id)
    UNION ALL
    SELECT 'raw_orders' FROM raw_orders HAVING count(*) > count(DISTINCT id)
),
models(model_name, tested_sources, size) AS (VALUES
    ('stg_customers', ['raw_customers'], (SELECT count(*) FROM raw_customers)),
    ('stg_orders', ['raw_orders'], (SELECT count(*) FROM raw_orders)),
    ('stg_items', [], (SELECT count(*) FROM raw_items)),
    ('stg_products', [], (SELECT count(*) FROM raw_products)),
    ('stg_stores', [], (SELECT count(*) FROM raw_stores)),
    ('stg_supplies', [], (SELECT count(*) FROM raw_supplies)),
    ('int_order_items', ['raw_orders'],
        (SELECT count(*) FROM raw_items LEFT JOIN raw_products USING (sku))),
    ('fct_orders', ['raw_orders'], (SELECT count(*) FROM raw_orders)),
    ('dim_customers', ['raw_customers', 'raw_orders'], (SELECT count(*) FROM raw_customers)),
    ('small_incremental', [], 1)
),
gated AS (
    SELECT
        model_name, size,
        ARRAY(SELECT name FROM failing WHERE name IN tested_sources ORDER BY name) AS blocked_by
    FROM models
)
SELECT
    model_name, if(blocked_by = [], 'built', 'skipped') AS status, blocked_by,
    if(blocked_by = [], size, NULL) AS row_count
FROM gated
