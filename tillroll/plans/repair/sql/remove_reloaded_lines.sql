WITH grouped AS (
    SELECT l.*, purchased_item_count AS stated,
        sum(quantity_purchased) OVER (PARTITION BY receipt_id) AS quantity,
        count(*) OVER equal_lines AS size,
        row_number() OVER (equal_lines ORDER BY l._id) AS place
    FROM fact_receipt_items l JOIN fact_receipts r ON r._id = l.receipt_id
    WHERE purchased_item_count > 0
    WINDOW equal_lines AS (PARTITION BY struct_update(l, _id := ''))
),
reloaded AS (
    SELECT *, (quantity // stated)::BIGINT AS copies FROM grouped
    WHERE quantity % stated = 0 AND quantity >= 2 * stated::BIGINT
    QUALIFY bool_and(size % (quantity // stated) = 0) OVER (PARTITION BY receipt_id)
)
SELECT _id, receipt_id, copies, final_price FROM reloaded WHERE place > size // copies
