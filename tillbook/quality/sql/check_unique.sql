-- The customer and order ids that occur more than once.
SELECT 'raw_customers' AS table_name, id, count(*) AS row_count
FROM raw_customers GROUP BY id HAVING count(id) > 1
UNION ALL
SELECT 'raw_orders', id, count(*)
FROM raw_orders GROUP BY id HAVING count(id) > 1
