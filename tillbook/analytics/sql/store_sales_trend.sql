-- Each store's sales on every date from its first to its last, with trailing totals.
WITH daily AS (
    SELECT store_id, ordered_at::DATE AS order_date, sum(order_total) AS amount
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
    SELECT store_id, order_date, coalesce(amount, 0)::BIGINT AS sales
    FROM calendar
    LEFT JOIN daily USING (store_id, order_date)
)
SELECT
    *,
    (sum(sales) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS sales_7d,
    (sum(sales) OVER (by_date RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS sales_28d,
    (sum(sales) OVER in_year)::BIGINT AS sales_year_to_date,
    lag(sales, 364) OVER by_date AS sales_year_ago
FROM series
WINDOW
    by_date AS (PARTITION BY store_id ORDER BY order_date),
    in_year AS (PARTITION BY store_id, year(order_date) ORDER BY order_date)
