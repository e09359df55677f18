WITH states AS (
    SELECT date_trunc('month', date_scanned)::DATE AS scan_month,
        CASE WHEN i._id IS NULL THEN 'no_item' WHEN brand_id IS NULL THEN 'no_brand'
            WHEN b._id IS NULL THEN 'unknown_brand' ELSE 'linked' END AS link_state,
        count(*) AS line_count, coalesce(sum(final_price), 0)::DECIMAL(20, 2) AS spend
    FROM fact_receipt_items l
    LEFT JOIN fact_receipts r ON r._id = l.receipt_id
    LEFT JOIN dim_items i ON i._id = l.item_id
    LEFT JOIN dim_brands b ON b._id = i.brand_id
    GROUP BY 1, 2
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY scan_month) AS line_share FROM states
