-- One use for every item, order row and perishable supply row, per store, week and supply.
WITH uses AS (
    SELECT
        store_id, date_trunc('week', ordered_at)::DATE AS week_start, s.id AS supply_id,
        i.sku, s.cost, count(*) OVER (PARTITION BY store_id, s.id, ordered_at::DATE) AS that_day
    FROM raw_items i
    JOIN raw_orders o ON o.id = i.order_id
    JOIN raw_supplies s ON s.sku = i.sku
    WHERE s.perishable AND o.ordered_at IS NOT NULL
)
SELECT
    store_id, week_start, supply_id,
    count(*) AS use_count, count(DISTINCT sku) AS product_count,
    sum(cost)::BIGINT AS supply_cost, max(that_day) AS peak_day_uses
FROM uses
GROUP BY ALL
