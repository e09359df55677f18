WITH
-- include plans/sql/branded_lines.sql
SELECT brand_id, name, max(date_scanned) AS last_scanned, count(*) AS line_count
FROM branded WHERE scan_month = (SELECT max(scan_month) FROM branded)
GROUP BY ALL ORDER BY line_count DESC, brand_id LIMIT 5
