SELECT
    (SELECT avg((lastlogin IS NULL)::INT) FROM dim_users) AS proportion_null_lastlogin,
    (SELECT avg((brand_code IS NULL)::INT) FROM dim_brands) AS proportion_null_brand_code,
    (SELECT count(*) FROM fact_receipts WHERE date_scanned::DATE - purchase_date::DATE > 100)
        AS late_scan_count,
    (SELECT avg((brand_id IS NULL)::INT) FROM dim_items) AS proportion_of_brand_id_null
