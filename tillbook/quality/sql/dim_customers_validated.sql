-- The customer dimension over the customers and orders whose id names exactly one distinct row.
WITH accepted_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_customers)
    QUALIFY count(id) OVER (PARTITION BY id) = 1
),
accepted_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders)
    QUALIFY count(id) OVER (PARTITION BY id) = 1
),
sold AS (
    SELECT i.order_id, p.price
    FROM raw_items i
    LEFT JOIN accepted_orders o ON o.id = i.order_id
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
    FROM accepted_orders o
    LEFT JOIN sold ON sold.order_id = o.id
    GROUP BY o.customer
)
SELECT
    c.id AS customer_id, c.name AS customer_name, placed AS count_lifetime_orders,
    earliest AS first_ordered_at, latest AS last_ordered_at,
    prices AS lifetime_spend_pretax, totals AS lifetime_spend,
    if(placed > 1, 'returning', 'new') AS customer_type
FROM accepted_customers c
LEFT JOIN lifetime ON lifetime.customer = c.id
