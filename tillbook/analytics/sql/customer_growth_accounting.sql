-- Every month's active customers by what they did before, and those who didn't come back.
WITH active AS (
    SELECT DISTINCT customer, date_trunc('month', ordered_at)::DATE AS order_month
    FROM raw_orders
    WHERE customer IS NOT NULL AND ordered_at IS NOT NULL
),
states AS (
    SELECT
        order_month,
        now.customer IS NOT NULL AS is_active,
        prior.customer IS NOT NULL AS was_active,
        order_month = min(order_month) OVER (PARTITION BY customer) AS is_first
    FROM active now
    FULL JOIN (
        SELECT customer, (order_month + INTERVAL 1 MONTH)::DATE AS order_month FROM active
    ) prior USING (customer, order_month)
),
calendar(order_month) AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
    FROM active
)
SELECT
    order_month,
    count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (is_first) AS new_customers,
    count(*) FILTER (is_active AND was_active) AS retained_customers,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS reactivated_customers,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM calendar
LEFT JOIN states USING (order_month)
GROUP BY order_month
