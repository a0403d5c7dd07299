-- The newest load of every loaded id, and every original row that no load replaces.
WITH loaded AS (
    SELECT * FROM order_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, load_seq DESC) = 1
)
SELECT
    id AS order_id, customer AS customer_id, ordered_at, store_id,
    subtotal, tax_paid, order_total, batch_no
FROM (FROM loaded UNION ALL BY NAME FROM raw_orders ANTI JOIN loaded USING (id))
