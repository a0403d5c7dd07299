SELECT sold.*, listed.product_price, costs.supply_cost, placed.ordered_at, placed.order_total
FROM {namespace}.stg_items sold
LEFT JOIN {namespace}.stg_products listed ON listed.product_id = sold.product_id
LEFT JOIN (
    SELECT product_id, sum(supply_cost) AS supply_cost
    FROM {namespace}.stg_supplies
    GROUP BY product_id
) costs ON costs.product_id = sold.product_id
LEFT JOIN {namespace}.stg_orders placed ON placed.order_id = sold.order_id
