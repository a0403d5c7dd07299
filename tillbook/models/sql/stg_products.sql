-- Every catalogue row, renamed.
SELECT p.sku AS product_id, COLUMNS('name|type|price|description') AS 'product_\0'
FROM raw_products p
