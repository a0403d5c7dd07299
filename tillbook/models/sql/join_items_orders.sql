-- Every item beside each row of its order.
SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id, o.ordered_at, o.order_total
FROM raw_items i
LEFT JOIN raw_orders o ON o.id = i.order_id
