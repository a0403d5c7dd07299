-- The size of every model after two runs.
WITH sold AS (
    SELECT i.id
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
)
SELECT * FROM (VALUES
    ('stg_customers', 'view', (SELECT count(*) FROM raw_customers), 2),
    ('stg_orders', 'view', (SELECT count(*) FROM raw_orders), 8),
    ('stg_items', 'view', (SELECT count(*) FROM raw_items), 3),
    ('stg_products', 'view', (SELECT count(*) FROM raw_products), 5),
    ('stg_stores', 'view', (SELECT count(*) FROM raw_stores), 4),
    ('stg_supplies', 'view', (SELECT count(*) FROM raw_supplies), 5),
    ('int_order_items', 'view', (SELECT count(*) FROM sold), 7),
    ('fct_orders', 'view', (SELECT count(*) FROM raw_orders), 9),
    ('dim_customers', 'view', (SELECT count(*) FROM raw_customers), 8),
    ('small_incremental', 'incremental', 2, 2)
) AS models(model_name, materialization, row_count, column_count)
