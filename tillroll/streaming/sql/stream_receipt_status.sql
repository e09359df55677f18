WITH
-- include sources/sql/parsed_exports.sql
SELECT _id AS receipt_id,
    first_value(rewards_receipt_status) OVER versions AS first_status,
    rewards_receipt_status AS current_status, modify_date, total_spent,
    count(*) OVER (PARTITION BY _id) AS documents
FROM receipt_documents WHERE valid
WINDOW versions AS (PARTITION BY _id ORDER BY modify_date NULLS FIRST, line_no)
QUALIFY row_number() OVER versions = count(*) OVER (PARTITION BY _id)
