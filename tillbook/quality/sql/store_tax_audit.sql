-- Tax collected and tax implied by the store's rate, per store and month.
WITH terms AS (
    SELECT id, max(tax_rate) FILTER (tax_rate BETWEEN 0 AND 1) AS rate, min(opened_at) AS opening
    FROM raw_stores
    GROUP BY id
),
rated AS (
    SELECT o.*, rate, opening, subtotal + tax_paid + rate IS NOT NULL AS checked
    FROM raw_orders o
    LEFT JOIN terms ON terms.id = o.store_id
)
SELECT
    store_id, date_trunc('month', ordered_at)::DATE AS order_month,
    count(*) AS order_rows,
    count(*) FILTER (checked) AS checked_rows,
    (sum(tax_paid) FILTER (checked))::BIGINT AS tax_collected,
    sum(subtotal) FILTER (checked) * max(rate) AS tax_expected,
    count(*) FILTER (abs(tax_paid - subtotal * rate) > 1) AS mismatched_rows,
    count(*) FILTER (ordered_at < opening) AS rows_before_opening
FROM rated
GROUP BY ALL
