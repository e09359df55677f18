-- Common table expressions: the four foreign keys, and each child row's value in them.
foreign_keys (child_table, child_column) AS (VALUES
    ('fact_receipts', 'user_id'), ('dim_items', 'brand_id'),
    ('fact_receipt_items', 'receipt_id'), ('fact_receipt_items', 'item_id')
),
links (child_column, value, found) AS (
    SELECT 'user_id', user_id, user_id IN (SELECT _id FROM dim_users) FROM fact_receipts
    UNION ALL SELECT 'brand_id', brand_id, brand_id IN (SELECT _id FROM dim_brands) FROM dim_items
    UNION ALL SELECT 'receipt_id', receipt_id, receipt_id IN (SELECT _id FROM fact_receipts)
    FROM fact_receipt_items
    UNION ALL SELECT 'item_id', item_id, item_id IN (SELECT _id FROM dim_items)
    FROM fact_receipt_items
)
