-- The amounts of both marts, rebuilt from the products and supplies as they stand after all loads.
WITH loaded_products AS (
    SELECT sku, price FROM product_loads
    WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY batch_no DESC, load_seq DESC) = 1
),
current_products AS (
    FROM loaded_products
    UNION ALL
    SELECT sku, price FROM raw_products ANTI JOIN loaded_products USING (sku)
),
loaded_supplies AS (
    SELECT id, sku, cost FROM supply_loads
    WHERE id IS NOT NULL AND sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, sku ORDER BY batch_no DESC, load_seq DESC) = 1
),
current_supplies AS (
    FROM loaded_supplies
    UNION ALL
    SELECT id, sku, cost FROM raw_supplies ANTI JOIN loaded_supplies USING (id, sku)
),
sold AS (
    SELECT
        i.order_id, p.price, (SELECT sum(s.cost) FROM current_supplies s WHERE s.id = i.sku) AS cost
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN current_products p ON p.sku = i.sku
),
lifetime AS (
    SELECT o.customer, sum(sold.price)::BIGINT AS prices, sum(o.order_total)::BIGINT AS totals
    FROM raw_orders o
    LEFT JOIN sold ON sold.order_id = o.id
    GROUP BY o.customer
)
SELECT
    'fct_orders' AS model_name, o.id AS row_id,
    (SELECT sum(cost) FROM sold WHERE sold.order_id = o.id)::BIGINT AS order_cost
FROM raw_orders o
UNION ALL BY NAME
SELECT
    'dim_customers' AS model_name, c.id AS row_id,
    prices AS lifetime_spend_pretax, totals AS lifetime_spend
FROM raw_customers c
LEFT JOIN lifetime ON lifetime.customer = c.id
