WITH
-- include plans/quality/sql/parts/foreign_keys.sql
, unique_values (table_name, column_name, key_value) AS (
    SELECT 'dim_users', '_id', _id FROM dim_users
    UNION ALL SELECT 'dim_brands', '_id', _id FROM dim_brands
    UNION ALL SELECT 'dim_brands', 'barcode', barcode FROM dim_brands
    UNION ALL SELECT 'dim_items', '_id', _id FROM dim_items
    UNION ALL SELECT 'dim_items', 'barcode', barcode FROM dim_items
    UNION ALL SELECT 'fact_receipts', '_id', _id FROM fact_receipts
    UNION ALL SELECT 'fact_receipt_items', '_id', _id FROM fact_receipt_items
)
SELECT table_name, column_name, 'repeated' AS violation, key_value, count(*) AS row_count
FROM unique_values GROUP BY ALL HAVING count(key_value) > 1
UNION ALL
SELECT child_table, child_column, 'dangling', value, count(*)
FROM foreign_keys JOIN links USING (child_column) WHERE value IS NOT NULL AND NOT found GROUP BY ALL
