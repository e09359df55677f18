WITH
-- include sources/sql/parsed_exports.sql
, objects AS (
    SELECT export_name, delivered_on, 'document' AS level, doc FROM parsed_lines
    UNION ALL SELECT export_name, delivered_on, 'item', doc FROM list_elements
),
members AS (
    SELECT * EXCLUDE (doc), unnest(json_keys(doc)) AS member, unnest(json_type(doc, '$.*')) AS kind
    FROM objects WHERE json_type(doc) = 'OBJECT'
)
SELECT export_name, delivered_on, level, member,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS occurrences
FROM members GROUP BY ALL
