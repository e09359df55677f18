WITH
-- include sources/sql/parsed_exports.sql
SELECT export_name, _id AS short_id, count(DISTINCT lower(full_id)) AS full_ids,
    count(*) AS documents, min(line_no) AS first_line_no,
    arg_min(lower(full_id), line_no) AS first_full_id
FROM identified_lines GROUP BY ALL HAVING full_ids > 1
