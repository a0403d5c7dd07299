-- The order rows without an id.
SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total
FROM raw_orders
WHERE id IS NULL
