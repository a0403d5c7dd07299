-- Every current item with the last price logged by the time of its order, and the last of all.
WITH loaded_orders AS (
    SELECT id, ordered_at FROM order_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, load_seq DESC) = 1
),
current_orders AS (
    FROM loaded_orders
    UNION ALL
    SELECT id, ordered_at FROM raw_orders ANTI JOIN loaded_orders USING (id)
),
loaded_items AS (
    SELECT id, order_id, sku FROM item_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, load_seq DESC) = 1
),
current_items AS (
    FROM loaded_items
    UNION ALL
    SELECT id, order_id, sku FROM raw_items ANTI JOIN loaded_items USING (id)
),
prices AS (
    SELECT sku, price, loaded_at, load_seq FROM product_loads
    UNION ALL
    SELECT sku, max(price), TIMESTAMP '-infinity', 0 FROM raw_products GROUP BY sku
),
sold AS (
    SELECT *, (SELECT min(ordered_at) FROM current_orders o WHERE o.id = i.order_id) AS ordered_at
    FROM current_items i
)
SELECT
    id AS order_item_id, order_id, sku AS product_id, ordered_at,
    (SELECT arg_max_null(price, (loaded_at, load_seq))
     FROM prices p WHERE p.sku = sold.sku AND p.loaded_at <= sold.ordered_at) AS price_at_sale,
    (SELECT arg_max_null(price, (loaded_at, load_seq))
     FROM prices p WHERE p.sku = sold.sku) AS current_price
FROM sold
