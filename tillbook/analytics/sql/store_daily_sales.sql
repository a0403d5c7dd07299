-- Trading figures per store and date; nulls form groups of their own.
WITH described AS (
    SELECT
        *,
        (SELECT min(name) FROM raw_stores s WHERE s.id = o.store_id) AS store_name,
        (SELECT count(*) FROM raw_items i WHERE i.order_id = o.id) AS item_rows
    FROM raw_orders o
)
SELECT
    store_id, ordered_at::DATE AS order_date, store_name,
    count(DISTINCT id) AS order_count,
    count(DISTINCT customer) AS customer_count,
    sum(item_rows)::BIGINT AS units,
    sum(subtotal)::BIGINT AS sales_pretax,
    sum(tax_paid)::BIGINT AS tax,
    sum(order_total)::BIGINT AS sales,
    avg(order_total) AS avg_order_total
FROM described
GROUP BY ALL
