-- Common table expressions: the valid first copies of the receipts, and which are orphans.
-- include sources/sql/parsed_exports.sql
, sound_receipts AS (
    SELECT *, user_id IS NOT NULL AND user_id NOT IN (SELECT _id FROM dim_users) AS orphan
    FROM receipt_documents
    QUALIFY valid AND line_no = min(line_no) OVER (PARTITION BY full_id)
)
