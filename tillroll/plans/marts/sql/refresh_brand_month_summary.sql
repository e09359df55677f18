WITH
-- include plans/loading/sql/parts/receipt_load.sql
, months AS (
    SELECT brand_id, date_trunc('month', date_scanned)::DATE AS scan_month, name,
        count(*) AS line_count, count(DISTINCT receipt_id) AS receipt_count,
        coalesce(sum(final_price), 0)::DECIMAL(20, 2) AS spend, max(date_scanned) AS last_scanned,
        bool_or(line_no IS NOT NULL OR receipt_id IN (SELECT _id FROM new_receipts)) AS gained
    FROM (FROM fact_receipt_items UNION ALL BY NAME FROM new_lines) l
    JOIN loaded_receipts r ON r._id = l.receipt_id AND date_scanned IS NOT NULL
    JOIN loaded_items i ON i._id = l.item_id AND brand_id IS NOT NULL
    LEFT JOIN dim_brands b ON b._id = i.brand_id
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (gained), bool_or(gained) OVER (PARTITION BY scan_month) AS refreshed FROM months
