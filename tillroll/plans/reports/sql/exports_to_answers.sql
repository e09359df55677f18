WITH RECURSIVE
-- include sources/sql/parsed_exports.sql
,
-- include plans/loading/sql/parts/empty_start.sql
,
-- include plans/loading/sql/parts/whole_load.sql
, dim_users AS MATERIALIZED (FROM loaded_users),
dim_brands AS MATERIALIZED (FROM loaded_brands),
dim_items AS MATERIALIZED (FROM loaded_items),
fact_receipts AS MATERIALIZED (FROM loaded_receipts),
fact_receipt_items AS MATERIALIZED (SELECT receipt_id, item_id, final_price FROM new_lines)
SELECT * FROM (
-- include plans/reports/sql/business_answers.sql
)
