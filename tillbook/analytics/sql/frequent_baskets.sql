-- Sets of skus in at least 5 baskets and a 2000th of all baskets. Each step extends the frequent
-- sets of every basket by one later sku.
WITH RECURSIVE lines AS (
    SELECT DISTINCT order_id, sku FROM raw_items WHERE order_id IS NOT NULL AND sku IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS n FROM lines),
contained(order_id, products) AS (
    SELECT order_id, [sku] FROM lines
    UNION ALL
    SELECT order_id, list_append(products, sku)
    FROM contained
    JOIN lines USING (order_id)
    WHERE sku > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, sku) >= (SELECT greatest(5, n / 2000) FROM total)
)
SELECT
    products, len(products)::INT AS set_size,
    count(*) AS basket_count, count(*) / (SELECT n FROM total) AS support
FROM contained
WHERE len(products) > 1
GROUP BY products
