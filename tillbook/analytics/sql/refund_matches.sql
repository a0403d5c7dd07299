-- Every refund with its receipt's sale, and the net sales of the month in which it is booked.
WITH sales AS (
    FROM raw_orders WHERE order_total >= 0
),
refunds AS (
    SELECT
        r.id AS refund_id, r.ordered_at AS refunded_at, r.order_total AS refund_total,
        (SELECT arg_max_null(receipt_id, slip_no) FROM refund_slips WHERE order_id = r.id)
            AS receipt_id
    FROM raw_orders r
    WHERE r.order_total < 0
),
dated AS (
    SELECT *, (SELECT min(ordered_at) FROM sales WHERE id = receipt_id) AS sold_at FROM refunds
),
judged AS (
    SELECT
        *,
        CASE
            WHEN receipt_id IS NULL THEN 'no_receipt'
            WHEN sold_at IS NULL THEN 'no_sale'
            WHEN refunded_at < sold_at THEN 'before_sale'
            ELSE 'matched'
        END AS status,
        date_trunc('month', if(status = 'matched', sold_at, refunded_at))::DATE AS booked_month
    FROM dated
),
booked AS (
    SELECT date_trunc('month', ordered_at)::DATE AS booked_in, order_total AS amount FROM sales
    UNION ALL
    SELECT booked_month, refund_total FROM judged
)
SELECT
    *,
    (SELECT sum(amount) FROM booked WHERE booked_in IS NOT DISTINCT FROM booked_month)::BIGINT
        AS month_net_sales
FROM judged
