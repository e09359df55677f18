SELECT rule_name, failing_rows, total_rows, failing_rows / nullif(total_rows, 0) AS share,
    0.05::DOUBLE AS max_share, failing_rows * 20 > total_rows AS alert
FROM (
    SELECT 'missing_last_login', count(*) - count(lastlogin), count(*) FROM dim_users
    UNION ALL SELECT 'missing_brand_code', count(*) - count(brand_code), count(*) FROM dim_brands
    UNION ALL SELECT 'unlinked_item', count(*) - count(brand_id), count(*) FROM dim_items
    UNION ALL SELECT 'late_scan',
        count(*) FILTER (date_scanned::DATE - purchase_date::DATE > 100), count(*)
    FROM fact_receipts
    UNION ALL SELECT 'unknown_user', count(user_id) - count(u._id), count(*)
    FROM fact_receipts LEFT JOIN dim_users u ON u._id = user_id
) counted (rule_name, failing_rows, total_rows)
