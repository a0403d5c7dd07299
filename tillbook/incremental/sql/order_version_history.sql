-- One row for each delivery that differs from its order's previous delivery.
WITH deliveries AS (
    SELECT DISTINCT *, (customer, ordered_at, store_id, subtotal, tax_paid, order_total) AS record
    FROM order_loads
    WHERE id IS NOT NULL
),
openings AS (
    SELECT * FROM deliveries
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY id ORDER BY batch_no, load_seq)
)
SELECT
    id AS order_id, (row_number() OVER versions)::INT AS version_no,
    customer AS customer_id, ordered_at, store_id, subtotal, tax_paid, order_total,
    loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to,
    lead(loaded_at) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY id ORDER BY batch_no, load_seq)
