-- Monthly sales per store from the original orders and from the orders after all loads.
WITH loaded_orders AS (
    SELECT * FROM order_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, load_seq DESC) = 1
),
current_orders AS (
    SELECT * EXCLUDE (load_seq, batch_no, loaded_at) FROM loaded_orders
    UNION ALL BY NAME
    SELECT * FROM raw_orders ANTI JOIN loaded_orders USING (id)
),
figures AS (
    SELECT
        store_id, date_trunc('month', ordered_at)::DATE AS order_month,
        count(*) FILTER (original) AS rows_before,
        count(*) FILTER (NOT original) AS rows_after,
        coalesce(sum(order_total) FILTER (original), 0)::BIGINT AS sales_before,
        coalesce(sum(order_total) FILTER (NOT original), 0)::BIGINT AS sales_after
    FROM (
        SELECT *, true AS original FROM raw_orders
        UNION ALL BY NAME
        SELECT *, false AS original FROM current_orders
    )
    GROUP BY ALL
)
SELECT *, rows_before <> rows_after OR sales_before <> sales_after AS restated FROM figures
