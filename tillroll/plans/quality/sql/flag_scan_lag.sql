SELECT _id AS receipt_id, (date_scanned::DATE - purchase_date::DATE)::INT AS lag_days,
    CASE WHEN lag_days < 0 THEN 'negative' WHEN lag_days <= 100 THEN 'normal'
        WHEN lag_days <= 150 THEN 'over_100' WHEN lag_days <= 1000 THEN 'over_150'
        WHEN lag_days > 1000 THEN 'over_1000' ELSE 'unknown' END AS lag_band
FROM fact_receipts
