-- The fate of every received row. A winner is compared with the rows that the table holds for its
-- id before the batch: the previous winner, or else the original rows.
WITH winners AS (
    SELECT *, (customer, ordered_at, store_id, subtotal, tax_paid, order_total) AS record
    FROM order_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_no ORDER BY load_seq DESC) = 1
),
chained AS (
    SELECT *, lag(record) OVER (PARTITION BY id ORDER BY batch_no) AS previous FROM winners
),
originals AS (
    SELECT id, list((customer, ordered_at, store_id, subtotal, tax_paid, order_total)) AS records
    FROM raw_orders
    GROUP BY id
),
fates AS (
    SELECT
        load_seq,
        if(previous IS NULL, records, [previous]) AS held,
        CASE
            WHEN held IS NULL THEN 'inserted'
            WHEN held IS NOT DISTINCT FROM [record] THEN 'unchanged'
            ELSE 'updated'
        END AS fate
    FROM chained
    LEFT JOIN originals USING (id)
)
SELECT
    batch_no,
    count(*) AS received_rows,
    count(*) - count(DISTINCT load_seq) AS repeated_rows,
    count(DISTINCT load_seq) FILTER (id IS NULL) AS null_key_rows,
    count(DISTINCT load_seq) FILTER (id IS NOT NULL AND fate IS NULL) AS superseded_rows,
    count(DISTINCT load_seq) FILTER (fate = 'inserted') AS inserted_rows,
    count(DISTINCT load_seq) FILTER (fate = 'updated') AS updated_rows,
    count(DISTINCT load_seq) FILTER (fate = 'unchanged') AS unchanged_rows
FROM order_loads
LEFT JOIN fates USING (load_seq)
GROUP BY batch_no
