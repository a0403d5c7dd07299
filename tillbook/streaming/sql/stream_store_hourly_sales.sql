-- Order rows, sales and tax per store and clock hour.
SELECT
    store_id, date_trunc('hour', ordered_at) AS hour_start,
    count(*) AS order_rows, sum(order_total)::BIGINT AS sales, sum(tax_paid)::BIGINT AS tax
FROM raw_orders
WHERE ordered_at IS NOT NULL
GROUP BY ALL
