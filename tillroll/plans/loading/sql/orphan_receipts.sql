WITH
-- include plans/loading/sql/parts/sound_receipts.sql
SELECT line_no, _id AS receipt_id, user_id, date_scanned, total_spent, rewards_receipt_status,
    count(*) OVER (PARTITION BY user_id) AS user_orphan_count,
    (sum(total_spent) OVER (PARTITION BY user_id))::DECIMAL(20, 2) AS user_orphan_spend
FROM sound_receipts WHERE orphan
