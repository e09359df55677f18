SELECT r._id AS receipt_id, l._id AS line_id, user_id, date_scanned, rewards_receipt_status,
    state AS user_state, createddate AS user_created, item_id, quantity_purchased, final_price,
    i.barcode, description, brand_id, name AS brand_name, b.category AS brand_category
FROM fact_receipts r
LEFT JOIN dim_users u ON u._id = r.user_id
LEFT JOIN fact_receipt_items l ON l.receipt_id = r._id
LEFT JOIN dim_items i ON i._id = l.item_id
LEFT JOIN dim_brands b ON b._id = i.brand_id
