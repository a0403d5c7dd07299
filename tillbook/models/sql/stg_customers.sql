-- Every customer row, renamed.
SELECT id AS customer_id, name AS customer_name FROM raw_customers
