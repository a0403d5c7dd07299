-- The newest text of every id.
WITH loaded AS (
    SELECT * FROM text_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, load_seq DESC) = 1
)
SELECT id, text, batch_no FROM loaded
