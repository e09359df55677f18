WITH
-- include sources/sql/parsed_exports.sql
SELECT delivered_on, count(*) AS line_count, count(*) - count(doc) AS malformed_lines,
    count(doc) AS documents,
    count(doc) FILTER (coalesce(json_type(doc, '/brandCode'), 'NULL') = 'NULL') AS missing_codes,
    missing_codes / nullif(count(doc), 0) AS missing_share, missing_codes * 20 > count(doc) AS alert
FROM parsed_lines WHERE export_name = 'brand_export' GROUP BY delivered_on
