-- Every catalogue row with the cost of its ingredients and the sales of its sku.
WITH recipes AS (SELECT sku, sum(cost)::BIGINT AS supply_cost FROM raw_supplies GROUP BY sku),
sales AS (
    SELECT
        sku, count(*) AS units, min(ordered_at) AS first_sold_at, max(ordered_at) AS last_sold_at
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    GROUP BY sku
)
SELECT
    sku AS product_id, COLUMNS('name|type|price|description') AS 'product_\0',
    supply_cost, price - supply_cost AS unit_margin,
    coalesce(units, 0) AS units_sold, first_sold_at, last_sold_at
FROM raw_products
LEFT JOIN recipes USING (sku)
LEFT JOIN sales USING (sku)
