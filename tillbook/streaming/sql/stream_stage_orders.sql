-- Each delivery with an order id, once.
SELECT DISTINCT
    load_seq, loaded_at, id AS order_id, customer AS customer_id, ordered_at, store_id,
    subtotal, tax_paid, order_total
FROM order_loads
WHERE id IS NOT NULL
