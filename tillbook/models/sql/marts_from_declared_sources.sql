-- The wholesale customers with lifetime measures. Amounts are rounded as they are written.
WITH lifetime AS (
    SELECT
        o_custkey,
        count(DISTINCT o_orderkey) AS placed,
        min(o_orderdate) AS earliest,
        max(o_orderdate) AS latest,
        sum(try_cast(p_retailprice::VARCHAR AS DECIMAL(18, 2))) AS prices,
        sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2))) AS totals
    FROM orders
    LEFT JOIN lineitem ON l_orderkey = o_orderkey
    -- As in the enriched items, a repeated order key repeats its lines.
    LEFT JOIN (SELECT o_orderkey AS repeated_key FROM orders) ON repeated_key = l_orderkey
    LEFT JOIN part ON p_partkey = l_partkey
    GROUP BY o_custkey
)
SELECT
    c_custkey AS customer_id, c_name AS customer_name, placed AS count_lifetime_orders,
    earliest AS first_ordered_at, latest AS last_ordered_at,
    prices AS lifetime_spend_pretax, totals AS lifetime_spend,
    if(placed > 1, 'returning', 'new') AS customer_type
FROM customer
LEFT JOIN lifetime ON o_custkey = c_custkey
