-- Every order row with the supply cost of its enriched items.
WITH sold AS (
    SELECT i.order_id, (SELECT sum(s.cost) FROM raw_supplies s WHERE s.id = i.sku) AS cost
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
)
SELECT
    id AS order_id, customer AS customer_id, ordered_at, store_id,
    subtotal, tax_paid, order_total, TIMESTAMP '2025-01-05 00:00:00' AS updated_at,
    (SELECT sum(cost) FROM sold WHERE sold.order_id = o.id)::BIGINT AS order_cost
FROM raw_orders o
