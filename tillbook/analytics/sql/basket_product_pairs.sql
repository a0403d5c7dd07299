-- Every pair of skus that shares a basket, with confidence and lift.
WITH lines AS (
    SELECT DISTINCT order_id, sku FROM raw_items WHERE order_id IS NOT NULL AND sku IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM lines)
SELECT
    a.sku AS product_a, b.sku AS product_b, count(*) AS basket_count,
    count(*) / a.baskets AS confidence_a_to_b,
    count(*) / b.baskets AS confidence_b_to_a,
    count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT order_id) FROM lines)) AS lift
FROM counted a
JOIN counted b ON b.order_id = a.order_id AND b.sku > a.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets
