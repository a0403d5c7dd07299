-- Distinct customers in the 1, 7 and 28 days up to every date.
WITH visits AS (
    SELECT DISTINCT customer, ordered_at::DATE AS visited
    FROM raw_orders
    WHERE customer IS NOT NULL AND ordered_at IS NOT NULL
),
calendar(order_date) AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE FROM visits
)
SELECT
    order_date,
    count(DISTINCT customer) FILTER (visited = order_date) AS active_1d,
    count(DISTINCT customer) FILTER (visited > order_date - 7) AS active_7d,
    count(DISTINCT customer) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar
LEFT JOIN visits ON visited BETWEEN order_date - 27 AND order_date
GROUP BY order_date
