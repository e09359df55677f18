SELECT date_scanned::DATE AS scan_day, rewards_receipt_status, count(*) AS receipt_count,
    avg(total_spent) AS average_spent, sum(purchased_item_count)::BIGINT AS total_items_purchased
FROM fact_receipts
WHERE date_scanned IS NOT NULL AND rewards_receipt_status IN ('FINISHED', 'REJECTED') GROUP BY 1, 2
