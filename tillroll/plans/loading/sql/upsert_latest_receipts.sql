WITH
-- include sources/sql/parsed_exports.sql
, latest AS (
    SELECT * EXCLUDE (line_no, delivered_on, doc, full_id, valid) FROM receipt_documents
    WHERE valid AND (user_id IS NULL OR user_id IN (SELECT _id FROM dim_users))
    QUALIFY row_number() OVER (
        PARTITION BY _id ORDER BY modify_date DESC NULLS LAST, line_no DESC) = 1
),
changed AS (
    SELECT l.*, if(s._id IS NULL, 'inserted', 'updated') AS action
    FROM latest l LEFT JOIN fact_receipts s ON s._id = l._id
    WHERE s._id IS NULL OR l.modify_date > coalesce(s.modify_date, '-infinity')
)
SELECT *, 'kept' AS action FROM fact_receipts ANTI JOIN changed USING (_id)
UNION ALL SELECT * FROM changed
