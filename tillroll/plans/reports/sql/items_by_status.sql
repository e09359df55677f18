SELECT rewards_receipt_status, sum(purchased_item_count)::BIGINT AS total_items_purchased
FROM fact_receipts WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED') GROUP BY ALL
