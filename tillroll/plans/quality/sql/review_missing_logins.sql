SELECT sign_up_source,
    count(*) AS user_count,
    count(*) FILTER (lastlogin IS NULL) AS missing_login,
    count(*) FILTER (lastlogin IS NULL AND _id IN (SELECT user_id FROM fact_receipts))
        AS missing_with_receipts,
    count(*) FILTER (lastlogin IS NULL AND active) AS missing_marked_active,
    missing_login / user_count AS missing_share
FROM dim_users GROUP BY sign_up_source
