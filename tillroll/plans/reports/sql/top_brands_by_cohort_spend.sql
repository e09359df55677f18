WITH
-- include plans/reports/sql/parts/cohort_lines.sql
SELECT name AS brand_name, sum(final_price)::DECIMAL(20, 2) AS total_spend
FROM cohort_lines GROUP BY ALL ORDER BY total_spend DESC NULLS LAST, brand_name LIMIT 5
