WITH RECURSIVE
-- include sources/sql/parsed_exports.sql
, ties AS MATERIALIZED (
    SELECT line_no, _id, unnest(
        ['id ' || _id, 'barcode ' || nullif(barcode, ''), 'code ' || nullif(brand_code, '')]) AS tie
    FROM brand_documents WHERE _id IS NOT NULL
),
reached (line_no, other) AS (
    SELECT line_no, line_no FROM ties
    UNION
    SELECT r.line_no, b.line_no
    FROM reached r JOIN ties a ON a.line_no = r.other JOIN ties b ON b.tie = a.tie
),
grouped AS (
    SELECT line_no, _id AS brand_id, min(other) AS group_id
    FROM reached JOIN ties USING (line_no) GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(DISTINCT brand_id) OVER (PARTITION BY group_id) AS group_brands
FROM grouped
