SELECT table_name, date_trunc('month', date_scanned)::DATE AS scan_month, count(*) AS row_count,
    coalesce(sum(money), 0)::DECIMAL(20, 2) AS amount
FROM (
    SELECT 'fact_receipts' AS table_name, date_scanned, total_spent AS money FROM fact_receipts
    UNION ALL SELECT 'fact_receipt_items', date_scanned, final_price
    FROM fact_receipt_items l LEFT JOIN fact_receipts r ON r._id = l.receipt_id
)
GROUP BY 1, 2
