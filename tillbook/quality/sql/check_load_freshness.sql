-- The age of each delivery log's newest row, compared in microseconds.
WITH newest(table_name, max_loaded_at) AS (
    SELECT 'order_loads', max(loaded_at) FROM order_loads
    UNION ALL
    SELECT 'item_loads', max(loaded_at) FROM item_loads
    UNION ALL
    SELECT 'text_loads', max(loaded_at) FROM text_loads
),
aged AS (
    SELECT
        *, TIMESTAMP '2025-02-12 00:00:00' AS as_of,
        epoch_us(as_of) - epoch_us(max_loaded_at) AS age
    FROM newest
)
SELECT
    table_name, as_of, max_loaded_at, age // 1000000 AS age_seconds,
    CASE
        WHEN age IS NULL OR age > 14 * 86400000000 THEN 'error'
        WHEN age > 7 * 86400000000 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM aged
