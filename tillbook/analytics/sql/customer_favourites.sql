-- Each known customer's most used store and most bought sku.
WITH stores AS (
    SELECT customer, store_id, count(DISTINCT id) AS placed
    FROM raw_orders
    WHERE id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY customer, store_id
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY placed DESC, store_id) = 1
),
products AS (
    SELECT customer, sku, count(*) AS units, count(*) OVER (PARTITION BY customer) AS skus
    FROM (SELECT DISTINCT customer, id AS order_id FROM raw_orders)
    JOIN raw_items USING (order_id)
    WHERE sku IS NOT NULL
    GROUP BY customer, sku
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY units DESC, sku) = 1
)
SELECT
    customer AS customer_id,
    store_id AS home_store_id, coalesce(placed, 0) AS home_store_orders,
    sku AS favourite_product_id, coalesce(units, 0) AS favourite_units,
    coalesce(skus, 0) AS distinct_products
FROM (SELECT DISTINCT id AS customer FROM raw_customers WHERE id IS NOT NULL)
LEFT JOIN stores USING (customer)
LEFT JOIN products USING (customer)
