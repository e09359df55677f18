WITH
-- include sources/sql/parsed_exports.sql
SELECT brand_id, date_trunc('month', date_scanned)::DATE AS scan_month, count(*) AS line_count,
    sum(final_price)::DECIMAL(20, 2) AS spend, max(date_scanned) AS last_scanned
FROM entries JOIN receipt_documents USING (line_no)
JOIN (SELECT DISTINCT barcode, brand_id FROM dim_items) USING (barcode)
WHERE valid AND valid_line AND brand_id IS NOT NULL AND date_scanned IS NOT NULL GROUP BY 1, 2
