WITH
-- include plans/loading/sql/parts/receipt_load.sql
, all_lines AS (
    SELECT receipt_id AS _id, item_id, final_price, true AS is_line
    FROM (FROM fact_receipt_items UNION ALL BY NAME FROM new_lines)
),
found AS (
    SELECT *, unnest(['user', 'receipt', 'item']) AS entity, unnest([user_id, _id, item_id]) AS target_id
    FROM loaded_receipts LEFT JOIN all_lines USING (_id)
)
SELECT entity, target_id, _id AS receipt_id, user_id, date_scanned, total_spent,
    count(is_line) AS line_count, coalesce(sum(final_price), 0)::DECIMAL(20, 2) AS line_spend
FROM found SEMI JOIN delete_requests USING (entity, target_id) GROUP BY ALL
