-- The age of the newest order at three clocks. Ages are compared in microseconds.
WITH reviews AS (
    SELECT
        unnest(['2025-01-05', '2025-01-10', '2025-01-20']::TIMESTAMP[]) AS as_of,
        max(ordered_at) AS max_loaded_at
    FROM raw_orders
),
aged AS (SELECT *, epoch_us(as_of) - epoch_us(max_loaded_at) AS age FROM reviews)
SELECT
    as_of, max_loaded_at, age // 1000000 AS age_seconds,
    CASE
        WHEN age IS NULL OR age > 14 * 86400000000 THEN 'error'
        WHEN age > 7 * 86400000000 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM aged
