SELECT _id AS receipt_id, rule_name,
    (epoch_us(due_first) - epoch_us(due_second)) // 1000000 AS gap_seconds
FROM (
    SELECT _id, 'scanned_before_purchase', purchase_date, date_scanned FROM fact_receipts
    UNION ALL SELECT _id, 'modified_before_created', create_date, modify_date FROM fact_receipts
    UNION ALL SELECT _id, 'finished_before_scanned', date_scanned, finished_date FROM fact_receipts
    UNION ALL SELECT _id, 'awarded_before_scanned', date_scanned, points_awarded_date
    FROM fact_receipts
) pairs (_id, rule_name, due_first, due_second)
WHERE due_second < due_first
