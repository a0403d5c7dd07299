-- The customer dimension with an order's total counted once per order row.
WITH sold AS (
    SELECT i.order_id, p.price
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
),
lifetime AS (
    SELECT
        o.customer,
        count(DISTINCT o.id) AS placed,
        min(o.ordered_at) AS earliest,
        max(o.ordered_at) AS latest,
        sum((SELECT sum(price) FROM sold WHERE sold.order_id = o.id))::BIGINT AS prices,
        sum(o.order_total)::BIGINT AS totals
    FROM raw_orders o
    GROUP BY o.customer
)
SELECT
    c.id AS customer_id, c.name AS customer_name, placed AS count_lifetime_orders,
    earliest AS first_ordered_at, latest AS last_ordered_at,
    prices AS lifetime_spend_pretax, totals AS lifetime_spend,
    if(placed > 1, 'returning', 'new') AS customer_type
FROM raw_customers c
LEFT JOIN lifetime ON lifetime.customer = c.id
