-- Common table expressions: items, receipts and lines loaded against known_users and known_brands.
screened_receipts AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN full_id IS NULL THEN 'no_key'
        WHEN line_no > min(line_no) OVER (PARTITION BY full_id) THEN 'repeat'
        WHEN NOT valid THEN 'invalid'
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT _id FROM known_users) THEN 'orphan'
        WHEN _id IN (SELECT _id FROM start_receipts) THEN 'stored' END AS refusal
    FROM receipt_documents
),
receipt_outcomes AS (
    SELECT * EXCLUDE (doc, full_id, valid, refusal), CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN line_no > min(line_no) OVER (PARTITION BY _id, refusal) THEN 'collision'
        ELSE 'inserted' END AS outcome
    FROM screened_receipts
),
new_receipts AS (
    SELECT * EXCLUDE (line_no, delivered_on, outcome)
    FROM receipt_outcomes WHERE outcome = 'inserted'
),
loaded_receipts AS (FROM start_receipts UNION ALL BY NAME FROM new_receipts),
first_entries AS (
    SELECT *, md5('dim_items/' || barcode) AS digest FROM entries
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY line_no, position) = 1
),
loaded_items AS (
    SELECT *, false AS inserted FROM start_items
    UNION ALL BY NAME
    SELECT format('{}-{}-3{}-8{}-{}',
            digest[1:8], digest[9:12], digest[14:16], digest[18:20], digest[21:32]) AS _id,
        barcode, description, category,
        (SELECT min(b._id) FROM known_brands b WHERE b.brand_code = e.brand_code) AS brand_id,
        true AS inserted
    FROM first_entries e
    WHERE bad_item_members = 0 AND barcode NOT IN (SELECT barcode FROM start_items)
),
new_lines AS (
    SELECT e.*, d._id AS receipt_id,
        (SELECT min(i._id) FROM loaded_items i WHERE i.barcode = e.barcode) AS item_id
    FROM entries e JOIN receipt_documents d USING (line_no)
    WHERE valid_line AND d._id IN (SELECT _id FROM loaded_receipts)
)
