WITH
-- include sources/sql/parsed_exports.sql
SELECT barcode, count(*) AS approx_entries, (sum(count(*)) OVER ())::BIGINT AS unlinked_entries
FROM entries WHERE barcode NOT IN (SELECT barcode FROM dim_items WHERE brand_id IS NOT NULL)
GROUP BY barcode QUALIFY approx_entries * 500 >= unlinked_entries
