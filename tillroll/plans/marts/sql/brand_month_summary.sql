WITH
-- include plans/sql/branded_lines.sql
SELECT brand_id, scan_month, name, count(*) AS line_count,
    count(DISTINCT receipt_id) AS receipt_count,
    coalesce(sum(final_price), 0)::DECIMAL(20, 2) AS spend, max(date_scanned) AS last_scanned
FROM branded WHERE scan_month IS NOT NULL GROUP BY ALL
