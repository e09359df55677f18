WITH
-- include sources/sql/parsed_exports.sql
, states AS (
    SELECT _id, delivered_on,
        struct_pack(barcode, brand_code, category, category_code, cpg, top_brand, name) AS state
    FROM (
        FROM dim_brands UNION ALL BY NAME (
            FROM brand_documents WHERE valid
            QUALIFY line_no = max(line_no) OVER (PARTITION BY _id, delivered_on)))
),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY _id ORDER BY delivered_on NULLS FIRST)
)
SELECT _id AS brand_id, (row_number() OVER in_order)::INT AS version, state.*,
    delivered_on AS valid_from, lead(delivered_on) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY _id ORDER BY delivered_on NULLS FIRST)
