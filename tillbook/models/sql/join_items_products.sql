-- Every item beside each price of its sku.
SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id, p.price AS product_price
FROM raw_items i
LEFT JOIN raw_products p ON p.sku = i.sku
