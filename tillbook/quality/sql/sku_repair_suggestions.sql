-- Each sold sku that isn't listed, with the one listed sku that differs only in case and spaces.
WITH unlisted AS (
    SELECT sku, count(*) AS item_rows
    FROM raw_items
    ANTI JOIN raw_products USING (sku)
    WHERE sku IS NOT NULL
    GROUP BY sku
),
listed AS (
    SELECT upper(replace(sku, ' ', '')) AS code, min(sku) AS suggested_id, max(price) AS price
    FROM raw_products
    GROUP BY code
    HAVING count(DISTINCT sku) = 1
)
SELECT sku AS product_id, item_rows, suggested_id, item_rows * price AS recoverable_revenue
FROM unlisted
LEFT JOIN listed ON code = upper(replace(sku, ' ', ''))
