WITH RECURSIVE
-- include sources/sql/parsed_exports.sql
, ties AS MATERIALIZED (
    SELECT DISTINCT _id,
        unnest(['barcode ' || nullif(barcode, ''), 'code ' || nullif(brand_code, '')]) AS tie
    FROM (FROM dim_brands UNION ALL BY NAME FROM brand_documents) WHERE _id IS NOT NULL
),
reached (brand_id, other) AS (
    SELECT _id, _id FROM dim_brands
    UNION
    SELECT brand_id, b._id FROM reached JOIN ties a ON a._id = other JOIN ties b ON b.tie = a.tie
),
fates AS (
    SELECT brand_id, min(other) AS survivor_id, min(nullif(brand_code, '')) AS least_code,
        (SELECT count(*) FROM dim_items i WHERE i.brand_id = reached.brand_id) AS items_before
    FROM reached JOIN dim_brands ON _id = other GROUP BY brand_id
)
SELECT brand_id, survivor_id,
    coalesce(nullif(brand_code, ''), least_code, brand_code) AS survivor_code, items_before,
    if(brand_id = survivor_id, sum(items_before) OVER (PARTITION BY survivor_id), 0)::BIGINT
        AS items_after
FROM fates JOIN dim_brands ON _id = survivor_id
