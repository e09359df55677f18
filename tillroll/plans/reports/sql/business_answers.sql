SELECT 'top_brands_latest_month' AS report, brand_id AS subject, line_count::DOUBLE AS value FROM (
-- include plans/reports/sql/top_brands_latest_month.sql
)
UNION ALL SELECT 'top_brands_previous_month', brand_id, line_count FROM (
-- include plans/reports/sql/top_brands_previous_month.sql
)
UNION ALL SELECT 'avg_spend_by_status', * FROM (
-- include plans/reports/sql/avg_spend_by_status.sql
)
UNION ALL SELECT 'items_by_status', * FROM (
-- include plans/reports/sql/items_by_status.sql
)
UNION ALL SELECT 'top_brands_by_cohort_spend', * FROM (
-- include plans/reports/sql/top_brands_by_cohort_spend.sql
)
UNION ALL SELECT 'top_brands_by_cohort_transactions', * FROM (
-- include plans/reports/sql/top_brands_by_cohort_transactions.sql
)
UNION ALL SELECT 'quality_audit', subject, value FROM (SELECT COLUMNS(*)::DOUBLE FROM (
-- include plans/quality/sql/quality_audit.sql
)) UNPIVOT INCLUDE NULLS (value FOR subject IN (
    proportion_null_lastlogin, proportion_null_brand_code, late_scan_count,
    proportion_of_brand_id_null))
