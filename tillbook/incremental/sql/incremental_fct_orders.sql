-- The order fact rebuilt from the orders and items as they stand after all loads.
WITH loaded_orders AS (
    SELECT * FROM order_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, load_seq DESC) = 1
),
current_orders AS (
    SELECT * EXCLUDE (load_seq, batch_no, loaded_at) FROM loaded_orders
    UNION ALL BY NAME
    SELECT * FROM raw_orders ANTI JOIN loaded_orders USING (id)
),
loaded_items AS (
    SELECT * FROM item_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, load_seq DESC) = 1
),
current_items AS (
    SELECT * EXCLUDE (load_seq, batch_no, loaded_at) FROM loaded_items
    UNION ALL BY NAME
    SELECT * FROM raw_items ANTI JOIN loaded_items USING (id)
),
sold AS (
    SELECT i.order_id, (SELECT sum(s.cost) FROM raw_supplies s WHERE s.id = i.sku) AS cost
    FROM current_items i
    LEFT JOIN current_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
)
SELECT
    id AS order_id, customer AS customer_id, ordered_at, store_id,
    subtotal, tax_paid, order_total,
    (SELECT sum(cost) FROM sold WHERE sold.order_id = o.id)::BIGINT AS order_cost
FROM current_orders o
