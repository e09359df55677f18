WITH
-- include plans/loading/sql/parts/sound_receipts.sql
, arrivals AS (
    SELECT _id AS user_id, min(delivered_on) AS released_on
    FROM user_documents WHERE valid GROUP BY _id
)
SELECT line_no, _id AS receipt_id, user_id, delivered_on AS parked_on, released_on, total_spent
FROM sound_receipts LEFT JOIN arrivals USING (user_id)
WHERE orphan AND (released_on IS NULL OR released_on > delivered_on)
