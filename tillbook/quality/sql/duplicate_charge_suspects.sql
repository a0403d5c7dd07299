-- Charges at most a minute after the previous one of the same customer, store and total.
WITH charges AS (
    SELECT
        id AS order_id, customer AS customer_id, store_id, order_total,
        min(ordered_at) AS ordered_at
    FROM raw_orders
    WHERE COLUMNS(['id', 'customer', 'store_id', 'ordered_at']) IS NOT NULL AND order_total > 0
    GROUP BY ALL
)
SELECT *, lag(order_id) OVER alike AS previous_order_id
FROM charges
WINDOW alike AS (PARTITION BY customer_id, store_id, order_total ORDER BY ordered_at, order_id)
QUALIFY ordered_at <= lag(ordered_at) OVER alike + INTERVAL 60 SECONDS
