WITH
-- include sources/sql/parsed_exports.sql
, keyed AS (FROM identified_lines WHERE full_id IS NOT NULL)
SELECT export_name, line_no, position, member, rule
FROM checked_members SEMI JOIN keyed USING (export_name, line_no) WHERE rule IS NOT NULL
UNION ALL
SELECT export_name, line_no, -1, 'rewardsReceiptItemList',
    if(json_type(doc, '/rewardsReceiptItemList') = 'NULL', 'null_value', 'wrong_form')
FROM keyed
WHERE export_name = 'receipt_export' AND json_type(doc, '/rewardsReceiptItemList') <> 'ARRAY'
