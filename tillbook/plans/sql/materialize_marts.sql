-- Rows and one summed amount for each stored mart and month.
WITH sold AS (
    SELECT i.order_id, o.ordered_at,
        (SELECT sum(s.cost) FROM raw_supplies s WHERE s.id = i.sku) AS cost
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
),
spend AS (
    SELECT o.customer, sum(o.order_total) AS amount
    FROM raw_orders o
    LEFT JOIN sold ON sold.order_id = o.id
    GROUP BY o.customer
),
stored(model_name, ordered_at, amount) AS (
    SELECT 'int_order_items', ordered_at, cost FROM sold
    UNION ALL
    SELECT 'fct_orders', ordered_at, (SELECT sum(cost) FROM sold WHERE sold.order_id = o.id)
    FROM raw_orders o
    UNION ALL
    SELECT 'dim_customers', NULL, amount FROM raw_customers LEFT JOIN spend ON customer = id
)
SELECT
    model_name, date_trunc('month', ordered_at)::DATE AS order_month,
    count(*) AS row_count, sum(amount)::BIGINT AS control_total
FROM stored
GROUP BY ALL
