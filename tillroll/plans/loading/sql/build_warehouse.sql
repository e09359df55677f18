WITH RECURSIVE
-- include sources/sql/parsed_exports.sql
,
-- include plans/loading/sql/parts/empty_start.sql
,
-- include plans/loading/sql/parts/whole_load.sql
SELECT table_name, row_count, unlinked_rows, coalesce(amount, 0)::DECIMAL(20, 2) AS amount
FROM (
    SELECT 'dim_users', count(*), 0, 0 FROM loaded_users
    UNION ALL SELECT 'dim_brands', count(*), count(*) - count(cpg), 0 FROM loaded_brands
    UNION ALL SELECT 'dim_items', count(*), count(*) - count(brand_id), 0 FROM loaded_items
    UNION ALL SELECT 'fact_receipts', count(*), count(*) - count(user_id), sum(total_spent)
    FROM loaded_receipts
    UNION ALL SELECT 'fact_receipt_items', count(*), count(*) - count(item_id), sum(final_price)
    FROM new_lines
) measured (table_name, row_count, unlinked_rows, amount)
