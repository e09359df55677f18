-- Common table expression: the lines of stored receipts whose stored item has a brand id.
branded AS (
    SELECT l.*, i.brand_id, r.user_id, r.purchase_date, r.date_scanned,
        date_trunc('month', r.date_scanned)::DATE AS scan_month,
        b._id IS NOT NULL AS brand_stored, b.name, b.category, b.cpg
    FROM fact_receipt_items l
    JOIN fact_receipts r ON r._id = l.receipt_id
    JOIN dim_items i ON i._id = l.item_id AND i.brand_id IS NOT NULL
    LEFT JOIN dim_brands b ON b._id = i.brand_id
)
