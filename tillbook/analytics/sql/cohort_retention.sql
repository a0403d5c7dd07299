-- Each first-order month's customers, followed through the latest month of all orders.
WITH placed AS (
    SELECT
        customer, order_total, date_trunc('month', ordered_at)::DATE AS order_month,
        min(date_trunc('month', ordered_at)::DATE) OVER (PARTITION BY customer) AS cohort_month
    FROM raw_orders
    WHERE customer IS NOT NULL AND ordered_at IS NOT NULL
),
calendar AS (
    SELECT
        cohort_month,
        unnest(generate_series(
            cohort_month, (SELECT max(order_month) FROM placed), INTERVAL 1 MONTH
        ))::DATE AS reported
    FROM placed
    GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, reported)::INT AS months_since,
    count(DISTINCT customer) AS cohort_size,
    count(DISTINCT customer) FILTER (order_month = reported) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(order_total) FILTER (order_month <= reported), 0)::BIGINT AS cumulative_sales,
    cumulative_sales / cohort_size AS sales_per_customer
FROM calendar
JOIN placed USING (cohort_month)
GROUP BY cohort_month, reported
