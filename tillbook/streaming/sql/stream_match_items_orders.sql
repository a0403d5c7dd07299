-- Each item delivery beside the deliveries of its order that were loaded within a day of it.
SELECT
    i.load_seq AS item_load_seq, o.load_seq AS order_load_seq,
    i.id AS order_item_id, i.order_id, i.sku AS product_id, o.ordered_at, o.order_total
FROM (SELECT DISTINCT * FROM item_loads) i
LEFT JOIN (SELECT DISTINCT * FROM order_loads) o
    ON o.id = i.order_id
    AND o.loaded_at BETWEEN i.loaded_at - INTERVAL 24 HOURS AND i.loaded_at + INTERVAL 24 HOURS
