-- Every store row with the lifetime figures of the orders that carry its id.
WITH trade AS (
    SELECT
        store_id AS id, count(*) AS placed, count(DISTINCT customer) AS customers,
        sum(order_total)::BIGINT AS lifetime_sales,
        min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
    FROM raw_orders
    GROUP BY store_id
)
SELECT
    id AS store_id, name, opened_at, tax_rate,
    coalesce(placed, 0) AS order_rows, coalesce(customers, 0) AS customer_count,
    lifetime_sales, first_ordered_at, last_ordered_at
FROM raw_stores
LEFT JOIN trade USING (id)
