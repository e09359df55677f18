-- Common table expressions: each user and brand line's outcome, and both tables after the load.
screened_users AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN full_id IS NULL THEN 'no_key'
        WHEN line_no > min(line_no) OVER (PARTITION BY full_id) THEN 'repeat'
        WHEN NOT valid THEN 'invalid'
        WHEN _id IN (SELECT _id FROM start_users) THEN 'stored' END AS refusal
    FROM user_documents
),
user_outcomes AS (
    SELECT * EXCLUDE (doc, full_id, valid, refusal), CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN line_no > min(line_no) OVER (PARTITION BY _id, refusal) THEN 'collision'
        ELSE 'inserted' END AS outcome
    FROM screened_users
),
loaded_users AS (
    FROM start_users UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, delivered_on, outcome) FROM user_outcomes WHERE outcome = 'inserted'
),
keyed_brands AS MATERIALIZED (
    SELECT line_no, 'id ' || full_id AS id_key, coalesce('barcode ' || barcode, '') AS barcode_key,
        row_number() OVER (ORDER BY line_no) AS step
    FROM brand_documents
    WHERE full_id IS NOT NULL AND json_type(doc, '/barcode') IN ('VARCHAR', 'NULL')
),
brand_walk (step, line_no, kept, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT b.step, b.line_no, NOT list_has_any(taken, [id_key, barcode_key]),
        if(list_has_any(taken, [id_key, barcode_key]), taken, taken || [id_key, barcode_key])
    FROM brand_walk w JOIN keyed_brands b ON b.step = w.step + 1
),
screened_brands AS (
    SELECT d.*, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN kept IS NULL THEN 'no_key'
        WHEN NOT kept THEN 'repeat'
        WHEN NOT valid THEN 'invalid'
        WHEN _id IN (SELECT _id FROM start_brands) THEN 'stored'
        WHEN barcode IN (SELECT barcode FROM start_brands) THEN 'barcode_taken' END AS refusal
    FROM brand_documents d LEFT JOIN (SELECT line_no, kept FROM brand_walk) USING (line_no)
),
brand_outcomes AS (
    SELECT * EXCLUDE (doc, full_id, valid, refusal), CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN line_no > min(line_no) OVER (PARTITION BY _id, refusal) THEN 'collision'
        ELSE 'inserted' END AS outcome
    FROM screened_brands
),
loaded_brands AS (
    FROM start_brands UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, delivered_on, outcome) FROM brand_outcomes WHERE outcome = 'inserted'
)
