WITH
-- include plans/sql/branded_lines.sql
, holdings AS (
    SELECT receipt_id, brand_id, count(*) OVER (PARTITION BY brand_id) AS baskets
    FROM branded GROUP BY receipt_id, brand_id
)
SELECT a.brand_id AS brand_a, b.brand_id AS brand_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT receipt_id) FROM holdings) / (a.baskets * b.baskets) AS lift
FROM holdings a JOIN holdings b ON a.receipt_id = b.receipt_id AND a.brand_id < b.brand_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
