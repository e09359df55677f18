WITH RECURSIVE
-- include sources/sql/parsed_exports.sql
,
-- include plans/loading/sql/parts/stored_start.sql
,
-- include plans/loading/sql/parts/whole_load.sql
, line_totals AS (
    SELECT receipt_id AS _id, count(*) AS lines, sum(final_price) AS spend
    FROM (FROM fact_receipt_items UNION ALL BY NAME FROM new_lines) GROUP BY receipt_id
)
SELECT date_trunc('month', date_scanned)::DATE AS scan_month,
    count(*) AS receipt_count,
    coalesce(sum(total_spent), 0)::DECIMAL(20, 2) AS total_spent,
    coalesce(sum(lines), 0)::BIGINT AS line_count,
    coalesce(sum(spend), 0)::DECIMAL(20, 2) AS line_spend
FROM loaded_receipts LEFT JOIN line_totals USING (_id)
GROUP BY 1
