WITH latest AS (
    FROM brand_code_history WHERE brand_code <> ''
    QUALIFY row_number() OVER (
        PARTITION BY brand_id ORDER BY valid_from DESC NULLS LAST, brand_code) = 1
)
SELECT _id, name, coalesce(b.brand_code, h.brand_code) AS brand_code,
    b.brand_code IS NULL AND h.brand_code IS NOT NULL AS filled
FROM dim_brands b LEFT JOIN latest h ON h.brand_id = b._id
