WITH
-- include plans/loading/sql/parts/receipt_load.sql
SELECT * FROM loaded_items
