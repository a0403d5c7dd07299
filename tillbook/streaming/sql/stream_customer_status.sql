-- Each customer's order count and label, and the time of their second order.
WITH timed AS (
    SELECT customer, min(ordered_at) AS placed_at
    FROM raw_orders
    WHERE id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY customer, id
),
comebacks AS (
    SELECT customer, list(placed_at ORDER BY placed_at)[2] AS since FROM timed GROUP BY customer
)
SELECT
    customer AS customer_id,
    count(DISTINCT id) AS count_lifetime_orders,
    min(ordered_at) AS first_ordered_at,
    max(ordered_at) AS last_ordered_at,
    if(count(DISTINCT id) > 1, 'returning', 'new') AS customer_type,
    since AS returning_since
FROM raw_orders
LEFT JOIN comebacks USING (customer)
WHERE customer IS NOT NULL
GROUP BY customer, since
