WITH
-- include sources/sql/parsed_exports.sql
SELECT line_no, position, e.brand_code, date_scanned,
    first(brand_id ORDER BY valid_from DESC NULLS LAST, brand_id) AS brand_id,
    count(DISTINCT h.brand_id)::INT AS candidates
FROM entries e JOIN receipt_documents USING (line_no)
LEFT JOIN brand_code_history h ON h.brand_code = e.brand_code AND h.brand_id IS NOT NULL
    AND coalesce(valid_from, '-infinity') <= date_scanned
    AND coalesce(valid_to, 'infinity') > date_scanned
WHERE valid AND e.brand_code <> '' GROUP BY 1, 2, 3, 4
