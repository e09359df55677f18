SELECT r._id AS receipt_id,
    count(l._id) AS line_count,
    coalesce(sum(final_price), 0)::DECIMAL(20, 2) AS line_spend,
    coalesce(sum(quantity_purchased), 0)::BIGINT AS line_quantity,
    (coalesce(total_spent, 0) - line_spend)::DECIMAL(20, 2) AS spend_gap,
    coalesce(purchased_item_count, 0) - line_quantity AS quantity_gap
FROM fact_receipts r LEFT JOIN fact_receipt_items l ON l.receipt_id = r._id
GROUP BY r._id, total_spent, purchased_item_count
HAVING spend_gap <> 0 OR quantity_gap <> 0
