-- Items are added up per order first. An order's total then counts once per item, or once if it
-- has none.
WITH totals AS (
    SELECT order_id, count(*) AS item_rows, sum(product_price) AS list_amount
    FROM {namespace}.int_order_items
    GROUP BY order_id
), lifetime AS (
    SELECT
        customer_id,
        count(DISTINCT order_id) AS count_lifetime_orders,
        min(ordered_at) AS first_ordered_at,
        max(ordered_at) AS last_ordered_at,
        sum(list_amount) AS lifetime_spend_pretax,
        sum(order_total * coalesce(item_rows, 1)) AS lifetime_spend
    FROM {namespace}.fct_orders LEFT JOIN totals USING (order_id)
    GROUP BY customer_id
)
SELECT *, if(count_lifetime_orders > 1, 'returning', 'new') AS customer_type
FROM {namespace}.stg_customers LEFT JOIN lifetime USING (customer_id)
