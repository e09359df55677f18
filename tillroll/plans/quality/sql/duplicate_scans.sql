WITH contents AS (
    SELECT receipt_id AS _id, list(DISTINCT item_id ORDER BY item_id) AS items
    FROM fact_receipt_items WHERE item_id IS NOT NULL GROUP BY receipt_id
)
SELECT _id AS receipt_id, first_value(_id) OVER purchase AS original_id,
    coalesce(user_id = first_value(user_id) OVER purchase, false) AS same_user, points_earned
FROM fact_receipts JOIN contents USING (_id)
WHERE purchase_date IS NOT NULL AND total_spent IS NOT NULL
WINDOW purchase AS (
    PARTITION BY purchase_date, total_spent, items ORDER BY date_scanned NULLS LAST, _id)
QUALIFY receipt_id <> original_id
