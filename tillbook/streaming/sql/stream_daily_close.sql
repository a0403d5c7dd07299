-- First deliveries by order date. One is late if an earlier batch was still loading 7 days after
-- that date had ended.
WITH arrivals AS (
    SELECT * FROM order_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, load_seq) = 1
),
judged AS (
    SELECT
        ordered_at::DATE AS order_date,
        coalesce(order_total, 0) AS amount,
        coalesce(
            (SELECT max(loaded_at) FROM order_loads l WHERE l.batch_no < a.batch_no)
                >= ordered_at::DATE + INTERVAL 8 DAYS,
            false
        ) AS late
    FROM arrivals a
    WHERE ordered_at IS NOT NULL
)
SELECT
    order_date,
    count(*) FILTER (NOT late) AS on_time_orders,
    sum(if(late, 0, amount))::BIGINT AS on_time_sales,
    count(*) FILTER (late) AS late_orders,
    sum(if(late, amount, 0))::BIGINT AS late_sales
FROM judged
GROUP BY order_date
