WITH coded AS MATERIALIZED (
    -- include plans/repair/sql/backfill_brand_codes.sql
),
by_receipts AS (WITH dim_brands AS (FROM coded) FROM (
    -- include plans/repair/sql/relink_items_from_receipts.sql
)),
by_catalog AS (WITH dim_brands AS (FROM coded) FROM (
    -- include plans/repair/sql/backfill_item_brands.sql
)),
by_description AS (
    -- include plans/repair/sql/link_items_by_description.sql
),
linked AS (
    SELECT _id AS item_id, r.barcode, coalesce(r.brand_id, c.brand_id, d.brand_id) AS brand_id,
        CASE WHEN r.filled THEN 'receipts' WHEN c.filled THEN 'catalog'
            WHEN r.brand_id IS NOT NULL THEN 'stored'
            WHEN d.brand_id IS NOT NULL THEN 'description' ELSE 'none' END AS link_source
    FROM by_receipts r JOIN by_catalog c USING (_id) LEFT JOIN by_description d ON d.item_id = _id
)
SELECT item_id, barcode, brand_id, brand_code, link_source
FROM linked LEFT JOIN coded ON _id = brand_id
