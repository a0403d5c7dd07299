-- Every order row, renamed and stamped with the year-end clock.
SELECT
    id AS order_id, customer AS customer_id, ordered_at, store_id,
    subtotal, tax_paid, order_total, TIMESTAMP '2025-01-05 00:00:00' AS updated_at
FROM raw_orders
