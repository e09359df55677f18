SELECT item_id, barcode, count(*) AS line_count,
    count(*) FILTER (needs_review OR user_flagged_new_item OR other_barcode OR other_price)
        AS flagged_lines,
    count(*) FILTER (needs_review) AS review_lines,
    count(*) FILTER (user_flagged_new_item) AS new_item_lines,
    count(*) FILTER (other_barcode) AS barcode_corrections,
    count(*) FILTER (other_price) AS price_corrections
FROM (
    SELECT l.*, barcode, user_flagged_barcode NOT IN ('', barcode) AS other_barcode,
        user_flagged_price <> final_price AS other_price
    FROM fact_receipt_items l JOIN dim_items i ON i._id = l.item_id
)
GROUP BY item_id, barcode HAVING flagged_lines > 0
