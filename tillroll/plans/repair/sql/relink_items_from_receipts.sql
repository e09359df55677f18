WITH
-- include sources/sql/parsed_exports.sql
, codes AS (SELECT brand_code, min(_id) AS named FROM dim_brands GROUP BY brand_code),
winners AS (
    SELECT barcode, named FROM entries JOIN codes USING (brand_code)
    WHERE brand_code <> '' GROUP BY barcode, named
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY barcode)
)
SELECT _id, barcode, coalesce(i.brand_id, named) AS brand_id,
    i.brand_id IS NULL AND named IS NOT NULL AS filled
FROM dim_items i LEFT JOIN winners USING (barcode)
