-- The not-null and unique tests on the customer and order ids.
WITH tests(table_name, check_name, failures) AS (
    SELECT 'raw_customers', 'not_null', count(*) FROM raw_customers WHERE id IS NULL
    UNION ALL
    SELECT 'raw_customers', 'unique', count(*)
    FROM (SELECT id FROM raw_customers GROUP BY id HAVING count(id) > 1)
    UNION ALL
    SELECT 'raw_orders', 'not_null', count(*) FROM raw_orders WHERE id IS NULL
    UNION ALL
    SELECT 'raw_orders', 'unique', count(*)
    FROM (SELECT id FROM raw_orders GROUP BY id HAVING count(id) > 1)
)
SELECT
    table_name, 'id' AS column_name, check_name, failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM tests
