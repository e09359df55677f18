WITH
-- include sources/sql/parsed_exports.sql
, coded AS (SELECT barcode, line_no, position, nullif(brand_code, '') AS code FROM entries),
leaders AS (
    SELECT barcode, code AS leading_code, count(*) AS leading_entries
    FROM coded WHERE code IS NOT NULL GROUP BY barcode, code
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY count(*) DESC, code) = 1
)
SELECT barcode, count(*) AS entries, count(DISTINCT code) AS distinct_codes,
    list(code ORDER BY line_no, position)[1] AS first_code, leading_code, leading_entries
FROM coded JOIN leaders USING (barcode)
GROUP BY barcode, leading_code, leading_entries HAVING first_code IS DISTINCT FROM leading_code
