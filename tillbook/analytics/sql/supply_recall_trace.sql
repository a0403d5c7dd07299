-- What each supply reaches through chains of recipes, found breadth first.
WITH RECURSIVE links AS (
    SELECT DISTINCT id, sku FROM raw_supplies WHERE id IS NOT NULL AND sku IS NOT NULL
),
reach(supply_id, sku, depth) USING KEY (supply_id, sku) AS (
    SELECT id, sku, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.supply_id, l.sku, r.depth + 1
    FROM reach r
    JOIN links l ON l.id = r.sku
    ANTI JOIN recurring.reach seen ON seen.supply_id = r.supply_id AND seen.sku = l.sku
),
reached_items AS (SELECT supply_id, order_id FROM reach JOIN raw_items USING (sku))
SELECT
    supply_id, count(*) AS products_reached, max(depth) AS max_depth,
    (SELECT count(*) FROM reached_items i WHERE i.supply_id = r.supply_id) AS item_rows,
    (
        SELECT count(DISTINCT customer)
        FROM reached_items i
        JOIN raw_orders o ON o.id = i.order_id
        WHERE i.supply_id = r.supply_id
    ) AS customer_count
FROM reach r
GROUP BY supply_id
