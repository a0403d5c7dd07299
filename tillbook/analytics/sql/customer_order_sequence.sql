-- Each customer's distinct orders, numbered by time and then id.
WITH placed AS (
    SELECT customer AS customer_id, id AS order_id, min(ordered_at) AS ordered_at
    FROM raw_orders
    WHERE id IS NOT NULL AND customer IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER in_time AS order_number,
    (epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER in_time)) // 1000000
        AS seconds_since_previous,
    if(row_number() OVER in_time = 1, 'new', 'returning') AS customer_type
FROM placed
WINDOW in_time AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
