-- Runs 1 and 4 hold the first batch alone; runs 2 and 3 hold the newest of all batches.
WITH selected AS (
    SELECT unnest([1, 4]) AS run_no, * FROM text_loads
    WHERE batch_no = (SELECT min(batch_no) FROM text_loads)
    UNION ALL
    SELECT unnest([2, 3]), * FROM text_loads
)
SELECT run_no, id, text
FROM selected
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_no, id ORDER BY batch_no DESC, load_seq DESC) = 1
