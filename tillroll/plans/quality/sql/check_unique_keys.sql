WITH
-- include sources/sql/parsed_exports.sql
, occurrences (check_name, key_value, line_no) AS (
    SELECT replace(export_name, '_export', '_id'), _id, line_no FROM identified_lines
    UNION ALL SELECT 'brand_barcode', barcode, line_no FROM brand_documents WHERE _id IS NOT NULL
    UNION ALL SELECT 'user_id', _id, NULL FROM dim_users
    UNION ALL SELECT 'brand_id', _id, NULL FROM dim_brands
    UNION ALL SELECT 'brand_barcode', barcode, NULL FROM dim_brands
    UNION ALL SELECT 'receipt_id', _id, NULL FROM fact_receipts
)
SELECT check_name, key_value, count(line_no) AS export_rows,
    count(*) - count(line_no) AS stored_rows, min(line_no) AS first_line_no
FROM occurrences GROUP BY ALL HAVING count(key_value) > 1
