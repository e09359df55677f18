WITH RECURSIVE corrections AS MATERIALIZED (
    SELECT barcode, user_flagged_barcode AS corrected_to
    FROM fact_receipt_items l JOIN dim_items i ON i._id = l.item_id
    WHERE user_flagged_barcode NOT IN ('', barcode) GROUP BY barcode, user_flagged_barcode
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY barcode)
),
walks (barcode, visited) AS (
    SELECT barcode, [corrected_to] FROM corrections
    UNION ALL
    SELECT w.barcode, visited || [corrected_to]
    FROM walks w JOIN corrections c ON c.barcode = visited[-1]
    WHERE NOT list_contains(visited, corrected_to)
),
longest AS (
    SELECT *, visited[-1] IN (SELECT barcode FROM corrections) AS loops FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY barcode)
)
SELECT barcode, visited[1] AS corrected_to, if(loops, NULL, visited[-1]) AS final_barcode,
    if(loops, NULL, len(visited))::INT AS hops, loops
FROM longest
