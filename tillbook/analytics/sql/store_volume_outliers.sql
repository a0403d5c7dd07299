-- Store days far from the median of the same weekday in the eight weeks before.
WITH daily AS (
    SELECT store_id, ordered_at::DATE AS order_date, count(*) AS amount
    FROM raw_orders
    WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
),
calendar(store_id, order_date) AS (
    SELECT store_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
    FROM daily
    GROUP BY store_id
),
series AS (
    SELECT store_id, order_date, coalesce(amount, 0)::BIGINT AS order_rows
    FROM calendar
    LEFT JOIN daily USING (store_id, order_date)
),
judged AS (
    SELECT
        s.store_id, s.order_date, s.order_rows,
        median(e.order_rows::DOUBLE) AS usual_rows, mad(e.order_rows::DOUBLE) AS spread
    FROM (SELECT *, order_date - unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS earlier FROM series) s
    JOIN series e ON e.store_id = s.store_id AND e.order_date = s.earlier
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT *, if(order_rows > usual_rows, 'high', 'low') AS direction
FROM judged
WHERE abs(order_rows - usual_rows) > 5 * greatest(spread, 1)
