WITH
-- include sources/sql/parsed_exports.sql
SELECT line_no, _id AS receipt_id, user_id, date_scanned, total_spent
FROM receipt_documents WHERE valid AND user_id IN (SELECT _id FROM user_documents WHERE valid)
