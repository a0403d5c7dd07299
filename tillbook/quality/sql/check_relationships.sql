-- Each non-null foreign key value that no parent row has.
WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'raw_orders', 'customer', c.customer
    FROM raw_orders c ANTI JOIN raw_customers p ON p.id = c.customer
    UNION ALL
    SELECT 'raw_orders', 'store_id', c.store_id
    FROM raw_orders c ANTI JOIN raw_stores p ON p.id = c.store_id
    UNION ALL
    SELECT 'raw_items', 'order_id', c.order_id
    FROM raw_items c ANTI JOIN raw_orders p ON p.id = c.order_id
    UNION ALL
    SELECT 'raw_items', 'sku', c.sku
    FROM raw_items c ANTI JOIN raw_products p ON p.sku = c.sku
    UNION ALL
    SELECT 'raw_supplies', 'sku', c.sku
    FROM raw_supplies c ANTI JOIN raw_products p ON p.sku = c.sku
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
