-- The customer dimension rebuilt from the orders and items as they stand after all loads.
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
    SELECT i.order_id, p.price
    FROM current_items i
    LEFT JOIN current_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
),
lifetime AS (
    SELECT
        o.customer,
        count(DISTINCT o.id) AS placed,
        min(o.ordered_at) AS earliest,
        max(o.ordered_at) AS latest,
        sum(sold.price)::BIGINT AS prices,
        sum(o.order_total)::BIGINT AS totals
    FROM current_orders o
    LEFT JOIN sold ON sold.order_id = o.id
    GROUP BY o.customer
)
SELECT
    c.id AS customer_id, c.name AS customer_name, placed AS count_lifetime_orders,
    earliest AS first_ordered_at, latest AS last_ordered_at,
    prices AS lifetime_spend_pretax, totals AS lifetime_spend,
    if(placed > 1, 'returning', 'new') AS customer_type
FROM raw_customers c
LEFT JOIN lifetime ON lifetime.customer = c.id
