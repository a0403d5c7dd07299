-- Revenue, ingredient cost and margin of the enriched items, per product and month.
WITH sold AS (
    SELECT i.sku, p.price, o.ordered_at,
        (SELECT sum(s.cost) FROM raw_supplies s WHERE s.sku = i.sku) AS cost
    FROM raw_items i
    LEFT JOIN raw_orders o ON o.id = i.order_id
    LEFT JOIN raw_products p ON p.sku = i.sku
),
monthly AS (
    SELECT
        sku AS product_id, date_trunc('month', ordered_at)::DATE AS order_month,
        count(*) AS units, sum(price)::BIGINT AS revenue, sum(cost)::BIGINT AS supply_cost
    FROM sold
    GROUP BY ALL
)
SELECT
    *,
    revenue - supply_cost AS margin,
    (revenue - supply_cost) / nullif(revenue, 0) AS margin_rate,
    revenue / nullif(sum(revenue) OVER (PARTITION BY order_month), 0) AS revenue_share
FROM monthly
