WITH
-- include sources/sql/parsed_exports.sql
, verdicts AS (
    SELECT *, doc IS NOT NULL AND (
        full_id IS NULL
        OR NOT valid
            AND line_no = min(line_no) OVER (PARTITION BY export_name, delivered_on, full_id)
        OR export_name = 'receipt_export'
            AND line_no IN (SELECT line_no FROM entries WHERE NOT valid_line)) AS blocks
    FROM judged_lines
)
SELECT export_name, delivered_on,
    count(*) AS line_count,
    count(*) - count(doc) AS malformed_lines,
    count(*) FILTER (blocks) AS blocking_lines,
    min(line_no) FILTER (blocks) AS first_blocking_line,
    NOT bool_or(blocks) AS may_load
FROM verdicts GROUP BY ALL
