WITH
-- include plans/loading/sql/parts/sound_receipts.sql
, inserted AS (
    SELECT * FROM sound_receipts ANTI JOIN fact_receipts USING (_id)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY _id)
)
SELECT user_id, count(*) AS receipt_count, sum(total_spent)::DECIMAL(20, 2) AS total_spent,
    min(date_scanned) AS first_scanned
FROM inserted WHERE orphan GROUP BY user_id
