-- The null order ids as one row, and each repeated id.
SELECT if(id IS NULL, 'not_null', 'unique') AS check_name, id, count(*) AS row_count
FROM raw_orders
GROUP BY id
HAVING id IS NULL OR count(*) > 1
