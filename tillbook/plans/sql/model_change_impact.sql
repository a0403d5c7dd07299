-- The mart figures that change when identical enriched items are reduced to one.
WITH sold AS (
    SELECT
        i.id, i.order_id, i.sku, p.price, o.ordered_at, o.order_total,
        (SELECT sum(s.cost) FROM raw_supplies s WHERE s.id = i.sku) AS cost
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
),
counted AS (
    SELECT *, count(*) AS copies FROM sold GROUP BY ALL
),
spent AS (
    SELECT o.customer, counted.price, o.order_total, coalesce(copies, 1) AS copies
    FROM raw_orders o
    LEFT JOIN counted ON counted.order_id = o.id
    WHERE o.customer IN (SELECT id FROM raw_customers)
),
figures(model_name, row_id, column_name, earlier, later) AS (
    SELECT 'fct_orders', order_id, 'order_cost', sum(cost * copies), sum(cost)
    FROM counted WHERE order_id IN (SELECT id FROM raw_orders) GROUP BY order_id
    UNION ALL
    SELECT 'dim_customers', customer, 'lifetime_spend_pretax', sum(price * copies), sum(price)
    FROM spent GROUP BY customer
    UNION ALL
    SELECT 'dim_customers', customer, 'lifetime_spend', sum(order_total * copies), sum(order_total)
    FROM spent GROUP BY customer
)
SELECT model_name, row_id, column_name, earlier::BIGINT AS value_before, later::BIGINT AS value_after
FROM figures
WHERE earlier IS DISTINCT FROM later
