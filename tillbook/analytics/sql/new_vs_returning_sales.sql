-- Monthly trade per store, by whether a row belongs to its customer's first order.
WITH labelled AS (
    SELECT
        *,
        CASE
            WHEN customer IS NULL THEN 'anonymous'
            WHEN id = first(id) OVER (PARTITION BY customer ORDER BY ordered_at, id) THEN 'new'
            ELSE 'returning'
        END AS customer_type
    FROM raw_orders
    WHERE id IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT
    store_id, date_trunc('month', ordered_at)::DATE AS order_month, customer_type,
    count(DISTINCT id) AS order_count, count(DISTINCT customer) AS customer_count,
    sum(order_total)::BIGINT AS sales
FROM labelled
GROUP BY ALL
