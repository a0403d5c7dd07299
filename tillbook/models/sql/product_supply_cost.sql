-- The cost under each supply id, null included.
SELECT id AS product_id, sum(cost)::BIGINT AS supply_cost FROM raw_supplies GROUP BY id
