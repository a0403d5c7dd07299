-- Enriched items grouped by every subset of store, product type and month.
WITH sold AS (
    SELECT i.order_id, p.price, o.store_id, p.type AS product_type,
        date_trunc('month', o.ordered_at)::DATE AS order_month
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
)
SELECT
    grouping(store_id, product_type, order_month)::INT AS rollup_level,
    store_id, product_type, order_month,
    count(*) AS units, sum(price)::BIGINT AS revenue, count(DISTINCT order_id) AS order_count
FROM sold
GROUP BY CUBE (store_id, product_type, order_month)
HAVING count(*) > 0
