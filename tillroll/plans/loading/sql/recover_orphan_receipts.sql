WITH
-- include plans/loading/sql/parts/receipt_load.sql
, recovered AS (
    FROM receipt_outcomes ANTI JOIN loaded_receipts USING (_id) WHERE outcome = 'orphan'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY _id)
),
late_users AS (
    SELECT _id FROM user_documents QUALIFY valid AND line_no = min(line_no) OVER (PARTITION BY full_id)
),
all_receipts AS (
    SELECT _id, user_id, 'stored' AS origin, total_spent FROM fact_receipts
    UNION ALL SELECT _id, user_id, 'loaded', total_spent FROM new_receipts
    UNION ALL
    SELECT _id, user_id, if(user_id IN (FROM late_users), 'released', 'admitted'), total_spent
    FROM recovered
),
all_lines AS (
    SELECT receipt_id, final_price FROM fact_receipt_items
    UNION ALL
    SELECT _id, final_price FROM entries JOIN receipt_documents USING (line_no) WHERE valid_line
)
SELECT _id AS receipt_id, user_id, origin, total_spent,
    count(l.receipt_id) AS line_count,
    coalesce(sum(final_price), 0)::DECIMAL(20, 2) AS line_spend
FROM all_receipts LEFT JOIN all_lines l ON l.receipt_id = _id
GROUP BY _id, user_id, origin, total_spent
