WITH listings AS (
    SELECT barcode, listed_at, coalesce(
        (SELECT min(_id) FROM dim_brands b WHERE b.brand_code = c.brand_code),
        (SELECT min(brand_id) FROM brand_code_history h
            WHERE h.brand_code = c.brand_code AND brand_id IN (SELECT _id FROM dim_brands))
    ) AS named
    FROM barcode_catalog c WHERE brand_code <> ''
),
winners AS (
    FROM listings WHERE named IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY listed_at DESC NULLS LAST, named) = 1
)
SELECT _id, barcode, coalesce(i.brand_id, named) AS brand_id,
    i.brand_id IS NULL AND named IS NOT NULL AS filled
FROM dim_items i LEFT JOIN winners USING (barcode)
