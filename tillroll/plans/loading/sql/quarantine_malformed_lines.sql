WITH
-- include sources/sql/parsed_exports.sql
SELECT export_name, line_no, delivered_on,
    CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN doc IS NULL THEN 'malformed' ELSE 'bad_id' END AS reason,
    raw_line
FROM identified_lines WHERE full_id IS NULL
