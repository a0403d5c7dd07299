-- Every item row, renamed.
SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id FROM raw_items i
