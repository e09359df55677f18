WITH members AS (
    SELECT _id AS user_id, date_trunc('month', createddate)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', createddate)) AS cohort_users
    FROM dim_users
)
SELECT cohort_month, date_diff('month', cohort_month, date_scanned::DATE)::INT AS months_since,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(*) AS receipt_count,
    coalesce(sum(total_spent), 0)::DECIMAL(20, 2) AS total_spent,
    count(DISTINCT user_id) / cohort_users AS active_share
FROM members JOIN fact_receipts USING (user_id)
WHERE months_since >= 0 GROUP BY 1, 2, 3
