SELECT _id AS receipt_id, user_id, points_awarded_date,
    coalesce(points_earned, 0)::DECIMAL(10, 2) AS points,
    (sum(coalesce(points_earned, 0))
        OVER (PARTITION BY user_id ORDER BY points_awarded_date, _id))::DECIMAL(20, 2) AS balance
FROM fact_receipts WHERE user_id IS NOT NULL AND points_awarded_date IS NOT NULL
