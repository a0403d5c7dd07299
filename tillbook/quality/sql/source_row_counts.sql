-- The number of rows in each source.
SELECT 'customers' AS source_name, 'raw_customers' AS table_name, count(*) AS row_count
FROM raw_customers
UNION ALL
SELECT 'orders', 'raw_orders', count(*) FROM raw_orders
UNION ALL
SELECT 'items', 'raw_items', count(*) FROM raw_items
UNION ALL
SELECT 'products', 'raw_products', count(*) FROM raw_products
UNION ALL
SELECT 'stores', 'raw_stores', count(*) FROM raw_stores
UNION ALL
SELECT 'supplies', 'raw_supplies', count(*) FROM raw_supplies
