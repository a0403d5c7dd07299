-- Each listed or sold sku's supply cost under both keys.
WITH costed AS (
    SELECT
        sku AS product_id,
        (SELECT count(*) FROM raw_items i WHERE i.sku = k.sku) AS units_sold,
        (SELECT sum(cost) FROM raw_supplies s WHERE s.id = k.sku)::BIGINT AS cost_by_id,
        (SELECT sum(cost) FROM raw_supplies s WHERE s.sku = k.sku)::BIGINT AS cost_by_sku
    FROM (SELECT sku FROM raw_products UNION SELECT sku FROM raw_items) k
    WHERE sku IS NOT NULL
)
SELECT *, units_sold * (coalesce(cost_by_sku, 0) - coalesce(cost_by_id, 0)) AS cost_gap
FROM costed
