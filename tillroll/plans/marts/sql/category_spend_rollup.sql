WITH
-- include plans/sql/branded_lines.sql
SELECT CASE grouping(category, cpg) WHEN 0 THEN 'manufacturer' WHEN 1 THEN 'category'
        ELSE 'total' END AS level,
    category, cpg, count(*) AS line_count, count(DISTINCT receipt_id) AS receipt_count,
    coalesce(sum(final_price), 0)::DECIMAL(20, 2) AS spend
FROM branded WHERE brand_stored GROUP BY ROLLUP (category, cpg) HAVING count(*) > 0
