-- Every item with the cost of the supplies whose id is its sku.
SELECT
    i.id AS order_item_id, i.order_id, i.sku AS product_id,
    (SELECT sum(s.cost) FROM raw_supplies s WHERE s.id = i.sku)::BIGINT AS supply_cost
FROM raw_items i
