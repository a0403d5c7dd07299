-- The loaded ids that are new, or that differ from at least one of their original rows.
WITH loaded AS (
    SELECT * FROM order_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, load_seq DESC) = 1
),
compared AS (
    SELECT
        id, count(*) AS old_rows,
        list_filter([
            if(bool_or(o.customer IS DISTINCT FROM l.customer), 'customer', NULL),
            if(bool_or(o.ordered_at IS DISTINCT FROM l.ordered_at), 'ordered_at', NULL),
            if(bool_or(o.store_id IS DISTINCT FROM l.store_id), 'store_id', NULL),
            if(bool_or(o.subtotal IS DISTINCT FROM l.subtotal), 'subtotal', NULL),
            if(bool_or(o.tax_paid IS DISTINCT FROM l.tax_paid), 'tax_paid', NULL),
            if(bool_or(o.order_total IS DISTINCT FROM l.order_total), 'order_total', NULL)
        ], lambda name: name IS NOT NULL) AS changed_columns
    FROM loaded l
    JOIN raw_orders o USING (id)
    GROUP BY id
)
SELECT id AS order_id, 'changed' AS change_type, changed_columns, old_rows
FROM compared
WHERE changed_columns <> []
UNION ALL
SELECT id, 'added', [], 0 FROM loaded ANTI JOIN raw_orders USING (id)
