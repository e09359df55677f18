WITH RECURSIVE
-- include plans/loading/sql/parts/receipt_load.sql
,
-- include plans/loading/sql/parts/dimension_load.sql
SELECT export_name, delivered_on, outcome, count(*) AS line_count
FROM (
    SELECT 'user_export' AS export_name, delivered_on, outcome FROM user_outcomes
    UNION ALL SELECT 'brand_export', delivered_on, outcome FROM brand_outcomes
    UNION ALL SELECT 'receipt_export', delivered_on, outcome FROM receipt_outcomes
)
GROUP BY ALL
