-- Item ids with more than one enriched row, and where the repeats come from.
WITH sold AS (
    SELECT i.id
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
),
enriched AS (SELECT id, count(*) AS row_count FROM sold GROUP BY id HAVING count(id) > 1)
SELECT
    id AS order_item_id, row_count, count(*) AS source_rows,
    bool_or((SELECT count(*) FROM raw_orders o WHERE o.id = i.order_id) > 1) AS repeated_order,
    bool_or((SELECT count(*) FROM raw_products p WHERE p.sku = i.sku) > 1) AS repeated_product
FROM raw_items i
JOIN enriched USING (id)
GROUP BY id, row_count
