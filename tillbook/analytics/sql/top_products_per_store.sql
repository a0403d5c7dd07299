-- The five skus with the most units in each store and month.
WITH counted AS (
    SELECT
        store_id, date_trunc('month', ordered_at)::DATE AS order_month,
        sku AS product_id, count(*) AS units
    FROM raw_items i
    JOIN raw_orders o ON o.id = i.order_id
    WHERE sku IS NOT NULL AND store_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    store_id, order_month,
    (row_number() OVER (place ORDER BY units DESC, product_id))::INT AS sales_rank,
    product_id, units, units / sum(units) OVER place AS unit_share
FROM counted
WINDOW place AS (PARTITION BY store_id, order_month)
QUALIFY sales_rank <= 5
