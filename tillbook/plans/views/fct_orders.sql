-- Orders without an id go round the join, so that they don't all meet in one task.
SELECT placed.*, totals.order_cost
FROM {namespace}.stg_orders placed
LEFT JOIN (
    SELECT order_id, sum(supply_cost) AS order_cost
    FROM {namespace}.int_order_items
    GROUP BY order_id
) totals ON totals.order_id = placed.order_id
WHERE placed.order_id IS NOT NULL
UNION ALL
SELECT *, NULL FROM {namespace}.stg_orders WHERE order_id IS NULL
