-- Enriched items added up per order id, null included.
WITH sold AS (
    SELECT i.order_id, p.price, (SELECT sum(s.cost) FROM raw_supplies s WHERE s.id = i.sku) AS cost
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
)
SELECT
    order_id, count(*) AS item_rows,
    sum(price)::BIGINT AS list_amount, sum(cost)::BIGINT AS order_cost
FROM sold
GROUP BY order_id
