-- Every supply row, with the supply's own id as the product key.
SELECT id AS product_id, name, cost AS supply_cost, perishable, sku FROM raw_supplies
