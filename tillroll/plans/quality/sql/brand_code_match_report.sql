WITH
-- include sources/sql/parsed_exports.sql
, codes AS (
    SELECT brand_code, count(*) AS entries, count(DISTINCT barcode) AS barcodes,
        (SELECT count(*) FROM dim_brands b WHERE b.brand_code = e.brand_code) AS stored_brands
    FROM entries e GROUP BY brand_code
)
SELECT *, CASE WHEN brand_code IS NULL THEN 'missing' WHEN stored_brands = 0 THEN 'unknown'
    WHEN stored_brands = 1 THEN 'matched' ELSE 'ambiguous' END AS verdict
FROM codes
