-- One row per item, matching order row and matching catalogue row.
SELECT
    i.id AS order_item_id, i.order_id, i.sku AS product_id, p.price AS product_price,
    (SELECT sum(s.cost) FROM raw_supplies s WHERE s.id = i.sku)::BIGINT AS supply_cost,
    o.ordered_at, o.order_total
FROM raw_items i
LEFT JOIN raw_orders o ON o.id = i.order_id
LEFT JOIN raw_products p ON p.sku = i.sku
