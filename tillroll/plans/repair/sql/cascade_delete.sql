WITH users AS (
    SELECT _id, true AS named FROM dim_users
    WHERE _id IN (SELECT target_id FROM delete_requests WHERE entity = 'user')
),
items AS (
    SELECT _id, true AS named FROM dim_items
    WHERE _id IN (SELECT target_id FROM delete_requests WHERE entity = 'item')
),
receipts AS (
    SELECT _id, named FROM (
        SELECT *, _id IN (SELECT target_id FROM delete_requests WHERE entity = 'receipt') AS named
        FROM fact_receipts
    )
    WHERE named OR user_id IN (SELECT _id FROM users)
)
SELECT table_name, _id, if(named, 'request', 'cascade') AS cause
FROM (
    SELECT 'dim_users' AS table_name, * FROM users
    UNION ALL SELECT 'dim_items', * FROM items
    UNION ALL SELECT 'fact_receipts', * FROM receipts
    UNION ALL SELECT 'fact_receipt_items', _id, false FROM fact_receipt_items
    WHERE receipt_id IN (SELECT _id FROM receipts) OR item_id IN (SELECT _id FROM items)
)
