WITH
-- include plans/loading/sql/parts/receipt_load.sql
SELECT line_no, position, receipt_id, if(item_id IS NULL, NULL, barcode) AS item_barcode,
    final_price, item_price, quantity_purchased, user_flagged_barcode, user_flagged_new_item,
    user_flagged_price, user_flagged_quantity, needs_review, rewards_group,
    rewards_product_partner_id
FROM new_lines
