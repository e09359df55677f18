WITH
-- include plans/sql/branded_lines.sql
, monthly AS (
    SELECT scan_month, brand_id, name, count(*) AS lines,
        count(*) FILTER (date_scanned::DATE - purchase_date::DATE > 100) AS late_lines
    FROM branded WHERE scan_month IS NOT NULL GROUP BY ALL
)
SELECT scan_month,
    (row_number() OVER (PARTITION BY scan_month ORDER BY late_lines - lines, brand_id))::INT
        AS place,
    brand_id, name, lines - late_lines AS line_count, late_lines
FROM monthly WHERE lines > late_lines QUALIFY place <= 5
