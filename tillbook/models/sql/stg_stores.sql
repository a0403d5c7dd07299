-- Every store row, renamed.
SELECT id AS store_id, name, opened_at, tax_rate FROM raw_stores
