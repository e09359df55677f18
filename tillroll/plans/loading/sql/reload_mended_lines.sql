WITH RECURSIVE
-- include sources/sql/parsed_exports.sql
,
-- include plans/loading/sql/parts/stored_start.sql
,
-- include plans/loading/sql/parts/whole_load.sql
, users_so_far AS MATERIALIZED (FROM loaded_users),
brands_so_far AS MATERIALIZED (FROM loaded_brands),
items_so_far AS MATERIALIZED (SELECT * EXCLUDE (inserted) FROM loaded_items),
receipts_so_far AS MATERIALIZED (FROM loaded_receipts),
mends AS (
    SELECT export_name, line_no, max(mend_id) AS mend_id, arg_max(raw_line, mend_id) AS raw_line
    FROM (
        SELECT 'user_export' AS export_name, * FROM user_mends
        UNION ALL SELECT 'brand_export', * FROM brand_mends
        UNION ALL SELECT 'receipt_export', * FROM receipt_mends)
    WHERE raw_line IS NOT NULL GROUP BY ALL
),
quarantined AS MATERIALIZED (
    SELECT export_name, line_no, delivered_on, mend_id, m.raw_line
    FROM judged_lines LEFT JOIN mends m USING (export_name, line_no) WHERE valid IS NOT TRUE
)
FROM (
    WITH RECURSIVE
    user_export AS (
        SELECT line_no, delivered_on, raw_line FROM quarantined WHERE export_name = 'user_export'),
    brand_export AS (
        SELECT line_no, delivered_on, raw_line FROM quarantined WHERE export_name = 'brand_export'),
    receipt_export AS (
        SELECT line_no, delivered_on, raw_line FROM quarantined WHERE export_name = 'receipt_export'),
    -- include sources/sql/parsed_exports.sql
    , sound_users AS (FROM user_documents WHERE valid),
    sound_brands AS (FROM brand_documents WHERE valid),
    sound_receipts AS (FROM receipt_documents WHERE valid)
    FROM (
        WITH RECURSIVE
        user_documents AS (FROM sound_users), start_users AS (FROM users_so_far),
        brand_documents AS (FROM sound_brands), start_brands AS (FROM brands_so_far),
        receipt_documents AS (FROM sound_receipts), start_receipts AS (FROM receipts_so_far),
        start_items AS (FROM items_so_far),
        -- include plans/loading/sql/parts/whole_load.sql
        , verdicts AS (
            SELECT 'user_export' AS export_name, line_no, _id, outcome AS verdict FROM user_outcomes
            UNION ALL SELECT 'brand_export', line_no, _id, outcome FROM brand_outcomes
            UNION ALL SELECT 'receipt_export', line_no, _id, outcome FROM receipt_outcomes
        ),
        appended AS (
            SELECT 'receipt_export' AS export_name, line_no, 'inserted' AS verdict,
                count(*) AS lines, sum(final_price) AS spend
            FROM new_lines GROUP BY line_no
        )
        SELECT export_name, line_no, mend_id,
            CASE WHEN mend_id IS NULL THEN 'unmended' WHEN verdict IS NULL THEN 'still_bad'
                WHEN verdict = 'inserted' THEN verdict ELSE 'skipped' END AS outcome,
            _id AS record_id,
            coalesce(lines, 0) AS appended_lines,
            coalesce(spend, 0)::DECIMAL(20, 2) AS appended_spend
        FROM quarantined LEFT JOIN verdicts USING (export_name, line_no)
        LEFT JOIN appended USING (export_name, line_no, verdict)
    )
)
