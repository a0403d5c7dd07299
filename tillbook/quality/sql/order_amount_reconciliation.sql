-- Every order row except those shown to agree with their items and with themselves.
WITH priced AS (
    SELECT order_id, (SELECT max(price) FROM raw_products p WHERE p.sku = i.sku) AS price
    FROM raw_items i
),
baskets AS (
    SELECT order_id AS id, count(*) AS n, count(price) AS priced, sum(price)::BIGINT AS amount
    FROM priced
    GROUP BY order_id
),
compared AS (
    SELECT
        o.id AS order_id, coalesce(n, 0) AS item_count, coalesce(n - priced, 0) AS unpriced_items,
        amount AS list_amount, subtotal - amount AS subtotal_gap,
        order_total - subtotal - tax_paid AS total_gap
    FROM raw_orders o
    LEFT JOIN baskets USING (id)
)
SELECT * FROM compared
WHERE (subtotal_gap = 0 AND total_gap = 0 AND unpriced_items = 0) IS NOT TRUE
