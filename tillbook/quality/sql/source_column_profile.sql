-- Nulls, distinct values and the most frequent value's rows, for every source column.
WITH declared(table_name, names) AS (VALUES
    ('raw_customers', 'id name'),
    ('raw_orders', 'id customer ordered_at store_id subtotal tax_paid order_total'),
    ('raw_items', 'id order_id sku'),
    ('raw_products', 'sku name type price description'),
    ('raw_stores', 'id name opened_at tax_rate'),
    ('raw_supplies', 'id name cost perishable sku')
),
cells(table_name, column_name, cell) AS (
    SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_stores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_stores)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_supplies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_supplies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows
FROM (SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM declared)
LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
