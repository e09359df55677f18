WITH resolved AS (
    -- include plans/repair/sql/resolve_barcode_corrections.sql
),
standing AS (SELECT barcode AS final_barcode, min(_id) AS new_item_id FROM dim_items GROUP BY barcode)
SELECT l._id AS line_id, item_id AS old_item_id, new_item_id, final_barcode AS new_barcode, hops,
    user_flagged_barcode AS old_flagged_barcode
FROM fact_receipt_items l JOIN dim_items i ON i._id = l.item_id
JOIN resolved USING (barcode) JOIN standing USING (final_barcode)
