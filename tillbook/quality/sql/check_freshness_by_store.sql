-- The age of each store's newest order at the year-end clock, compared in microseconds.
WITH aged AS (
    SELECT
        store_id, max(ordered_at) AS max_loaded_at,
        epoch_us(TIMESTAMP '2025-01-05 00:00:00') - epoch_us(max(ordered_at)) AS age
    FROM (SELECT id AS store_id FROM raw_stores UNION SELECT store_id FROM raw_orders)
    LEFT JOIN raw_orders USING (store_id)
    WHERE store_id IS NOT NULL
    GROUP BY store_id
)
SELECT
    store_id, max_loaded_at, age // 1000000 AS age_seconds,
    CASE
        WHEN age IS NULL OR age > 14 * 86400000000 THEN 'error'
        WHEN age > 7 * 86400000000 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM aged
