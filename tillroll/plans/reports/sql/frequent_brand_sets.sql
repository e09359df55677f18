WITH RECURSIVE
-- include plans/sql/branded_lines.sql
, holders AS MATERIALIZED (
    SELECT brand_id, list(DISTINCT receipt_id) AS receipts,
        (SELECT count(DISTINCT receipt_id) FROM branded) AS n
    FROM branded GROUP BY brand_id
    HAVING count(DISTINCT receipt_id) >= greatest(3, n / 1000)
),
brand_sets (brands, receipts, n) AS (
    SELECT [brand_id], receipts, n FROM holders
    UNION ALL
    SELECT brands || [brand_id], list_intersect(s.receipts, h.receipts), s.n
    FROM brand_sets s JOIN holders h ON brand_id > brands[-1]
    WHERE len(list_intersect(s.receipts, h.receipts)) >= greatest(3, s.n / 1000)
)
SELECT array_to_string(brands, ',') AS brand_ids, len(brands)::INT AS set_size,
    len(receipts) AS baskets, len(receipts) / n AS support
FROM brand_sets
