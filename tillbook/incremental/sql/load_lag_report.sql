-- Exact percentiles of the time that new orders took to be loaded, per batch.
WITH arrivals AS (
    SELECT * FROM order_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, load_seq) = 1
),
lags AS (
    SELECT batch_no, (epoch_us(loaded_at) - epoch_us(ordered_at)) // 1000000 AS delay
    FROM arrivals
    ANTI JOIN raw_orders USING (id)
    WHERE ordered_at IS NOT NULL
)
SELECT
    batch_no,
    count(*) AS new_orders,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag_seconds,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_lag_seconds,
    max(delay) AS max_lag_seconds,
    count(*) FILTER (delay > 7 * 86400) AS over_7_days,
    count(*) FILTER (delay > 14 * 86400) AS over_14_days,
    count(*) FILTER (delay < 0) AS future_dated
FROM lags
GROUP BY batch_no
