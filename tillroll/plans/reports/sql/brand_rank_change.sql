WITH
-- include plans/sql/branded_lines.sql
, ranked AS (
    SELECT brand_id, name, count(*) AS lines,
        date_diff('month', scan_month, max(scan_month) OVER ()) AS months_back,
        (rank() OVER (PARTITION BY scan_month ORDER BY count(*) DESC))::INT AS place
    FROM branded GROUP BY brand_id, name, scan_month
)
SELECT l.brand_id, l.name, l.lines AS line_count, l.place AS latest_rank,
    coalesce(p.lines, 0) AS previous_line_count, p.place AS previous_rank,
    p.place - l.place AS rank_change
FROM ranked l LEFT JOIN ranked p ON p.brand_id = l.brand_id AND p.months_back = 1
WHERE l.months_back = 0 ORDER BY l.lines DESC, l.brand_id LIMIT 5
