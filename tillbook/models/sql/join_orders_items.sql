-- Every order row beside each of its items, once per row of that order and of the item's sku.
SELECT
    o.id AS order_id, o.customer AS customer_id, o.ordered_at, o.order_total,
    i.id AS order_item_id, i.sku AS product_id, p.price AS product_price
FROM raw_orders o
LEFT JOIN raw_items i ON i.order_id = o.id
LEFT JOIN raw_orders again ON again.id = i.order_id
LEFT JOIN raw_products p ON p.sku = i.sku
