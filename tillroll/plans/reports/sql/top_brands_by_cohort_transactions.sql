WITH
-- include plans/reports/sql/parts/cohort_lines.sql
SELECT name AS brand_name, count(DISTINCT receipt_id) AS num_transactions
FROM cohort_lines GROUP BY ALL ORDER BY num_transactions DESC, brand_name LIMIT 5
