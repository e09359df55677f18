WITH
-- include plans/loading/sql/parts/sound_receipts.sql
SELECT date_trunc('month', date_scanned)::DATE AS scan_month,
    count(*) AS receipt_count,
    sum(r.total_spent)::DECIMAL(20, 2) AS total_spent,
    count(*) FILTER (orphan) AS orphan_count,
    sum(if(orphan, r.total_spent, 0))::DECIMAL(20, 2) AS orphan_spent,
    count(DISTINCT user_id) FILTER (orphan) AS missing_users,
    orphan_spent::DOUBLE / nullif(sum(r.total_spent), 0) AS lost_share
FROM sound_receipts r GROUP BY 1
