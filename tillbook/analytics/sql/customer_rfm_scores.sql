-- Scores from 1 to 5 by the share of customers who are strictly worse at the year-end clock.
WITH measured AS (
    SELECT
        customer AS customer_id,
        (DATE '2025-01-05' - max(ordered_at)::DATE)::INT AS recency_days,
        count(DISTINCT id) AS frequency,
        coalesce(sum(order_total), 0)::BIGINT AS monetary
    FROM raw_orders
    WHERE customer IS NOT NULL AND ordered_at < TIMESTAMP '2025-01-05 00:00:00'
    GROUP BY customer
),
sized AS (SELECT *, count(*) OVER () AS n FROM measured)
SELECT
    * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INT AS monetary_score
FROM sized
