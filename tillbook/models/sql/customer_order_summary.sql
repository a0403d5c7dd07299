-- Lifetime measures for every customer value in the orders, null included.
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
        sum(sold.price)::BIGINT AS prices,
        sum(o.order_total)::BIGINT AS totals
    FROM raw_orders o
    LEFT JOIN sold ON sold.order_id = o.id
    GROUP BY o.customer
)
SELECT
    customer AS customer_id, placed AS count_lifetime_orders, placed > 1 AS is_repeat_buyer,
    earliest AS first_ordered_at, latest AS last_ordered_at,
    prices AS lifetime_spend_pretax, totals AS lifetime_spend
FROM lifetime
