-- A customer's orders at one store, split wherever more than 30 minutes pass.
WITH marked AS (
    SELECT *, ordered_at > lag(ordered_at) OVER in_time + INTERVAL 30 MINUTES AS starts_visit
    FROM raw_orders
    WHERE customer IS NOT NULL AND store_id IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer, store_id ORDER BY ordered_at)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_visit) OVER so_far AS visit_no
    FROM marked
    WINDOW so_far AS (PARTITION BY customer, store_id ORDER BY ordered_at)
)
SELECT
    customer AS customer_id, store_id,
    min(ordered_at) AS visit_start, max(ordered_at) AS visit_end,
    count(*) AS order_rows, sum(order_total)::BIGINT AS spend
FROM numbered
GROUP BY customer, store_id, visit_no
