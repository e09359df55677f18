SELECT rewards_receipt_status, avg(total_spent) AS average_spent
FROM fact_receipts WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED') GROUP BY ALL
