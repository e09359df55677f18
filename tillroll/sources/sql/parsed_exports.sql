-- Common table expressions: the export lines as typed documents and entries.
export_lines AS (
    SELECT 'user_export' AS export_name, * FROM user_export
    UNION ALL SELECT 'brand_export', * FROM brand_export
    UNION ALL SELECT 'receipt_export', * FROM receipt_export
),
parsed_lines AS (
    SELECT *,
        -- json_valid also lets trailing commas, NaN and Infinity through.
        CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN raw_line END AS doc
    FROM export_lines
),
identified_lines AS (
    SELECT *,
        CASE WHEN json_type(doc, '/_id/$oid') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(doc, '/_id/$oid'), '[0-9a-fA-F]{24}')
        THEN json_extract_string(doc, '/_id/$oid') END AS full_id,
        lower('00000000-0000-0000-' || full_id[1:4] || '-' || full_id[5:16]) AS _id
    FROM parsed_lines
),
list_elements AS (
    SELECT export_name, line_no, delivered_on, _id,
        (generate_subscripts(elements, 1) - 1)::INT AS position, unnest(elements)::VARCHAR AS doc
    FROM (
        SELECT * EXCLUDE (doc), json_extract(doc, '$.rewardsReceiptItemList[*]') AS elements
        FROM identified_lines
        WHERE export_name = 'receipt_export' AND json_type(doc, '/rewardsReceiptItemList') = 'ARRAY'
    )
),
json_objects AS (
    SELECT export_name AS subject, export_name, line_no, -1 AS position, doc
    FROM identified_lines WHERE doc IS NOT NULL
    UNION ALL
    SELECT 'entry', export_name, line_no, position, doc FROM list_elements
    WHERE json_type(doc, '/barcode') = 'VARCHAR' AND json_extract_string(doc, '/barcode') <> ''
),
member_rules (subject, member, form, max_length, if_absent) AS (VALUES
    ('user_export', 'state', 'string', 2, NULL),
    ('user_export', 'createdDate', 'timestamp', NULL, NULL),
    ('user_export', 'lastLogin', 'timestamp', NULL, NULL),
    ('user_export', 'role', 'string', 20, 'CONSUMER'),
    ('user_export', 'active', 'boolean', NULL, 'false'),
    ('user_export', 'signUpSource', 'string', NULL, NULL),
    ('brand_export', 'barcode', 'string', 50, NULL),
    ('brand_export', 'brandCode', 'string', 50, NULL),
    ('brand_export', 'category', 'string', 100, NULL),
    ('brand_export', 'categoryCode', 'string', 50, NULL),
    ('brand_export', 'cpg', 'link', NULL, NULL),
    ('brand_export', 'topBrand', 'boolean', NULL, 'false'),
    ('brand_export', 'name', 'string', 100, NULL),
    ('receipt_export', 'userId', 'id', NULL, NULL),
    ('receipt_export', 'purchaseDate', 'timestamp', NULL, NULL),
    ('receipt_export', 'dateScanned', 'timestamp', NULL, NULL),
    ('receipt_export', 'createDate', 'timestamp', NULL, NULL),
    ('receipt_export', 'modifyDate', 'timestamp', NULL, NULL),
    ('receipt_export', 'finishedDate', 'timestamp', NULL, NULL),
    ('receipt_export', 'pointsAwardedDate', 'timestamp', NULL, NULL),
    ('receipt_export', 'pointsEarned', 'money', NULL, '0'),
    ('receipt_export', 'bonusPointsEarned', 'int', NULL, '0'),
    ('receipt_export', 'bonusPointsEarnedReason', 'string', NULL, NULL),
    ('receipt_export', 'purchasedItemCount', 'int', NULL, '0'),
    ('receipt_export', 'totalSpent', 'money', NULL, '0'),
    ('receipt_export', 'rewardsReceiptStatus', 'string', NULL, NULL),
    ('entry', 'barcode', 'string', 50, NULL),
    ('entry', 'description', 'string', NULL, 'UNKNOWN'),
    ('entry', 'category', 'string', NULL, NULL),
    ('entry', 'brandCode', 'string', NULL, NULL),
    ('entry', 'finalPrice', 'money', NULL, '0'),
    ('entry', 'itemPrice', 'money', NULL, '0'),
    ('entry', 'quantityPurchased', 'int', NULL, '1'),
    ('entry', 'userFlaggedBarcode', 'string', 50, NULL),
    ('entry', 'userFlaggedNewItem', 'flag', NULL, 'false'),
    ('entry', 'userFlaggedPrice', 'money', NULL, NULL),
    ('entry', 'userFlaggedQuantity', 'int', NULL, '1'),
    ('entry', 'needsReview', 'flag', NULL, 'false'),
    ('entry', 'rewardsGroup', 'string', NULL, NULL),
    ('entry', 'rewardsProductPartnerId', 'id', NULL, NULL)
),
read_members AS (
    SELECT export_name, line_no, position, member, form, max_length, if_absent,
        '/' || member
            || CASE form WHEN 'timestamp' THEN '/$date' WHEN 'link' THEN '/$id/$oid' ELSE '' END
            AS path,
        json_type(doc, '/' || member) AS member_kind,
        CASE WHEN form = 'link' THEN json_type(doc, '/' || member || '/$id') END AS link_kind,
        json_type(doc, path) AS kind,
        json_extract_string(doc, path) AS written
    FROM json_objects JOIN member_rules USING (subject)
),
formed_members AS (
    SELECT *,
        kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AS is_number,
        try_cast(written AS DOUBLE) AS number,
        kind = 'VARCHAR' AND regexp_full_match(written, '[0-9a-fA-F]{24}') AS is_id,
        coalesce(CASE form
            WHEN 'string' THEN kind = 'VARCHAR'
            WHEN 'boolean' THEN kind = 'BOOLEAN'
            WHEN 'flag' THEN true
            WHEN 'id' THEN is_id
            WHEN 'link' THEN member_kind = 'OBJECT' AND coalesce(link_kind, 'OBJECT') = 'OBJECT'
                AND (coalesce(kind, 'NULL') = 'NULL' OR is_id)
            WHEN 'timestamp' THEN kind = 'NULL' OR is_number AND trunc(number) = number
            WHEN 'int' THEN is_number OR kind = 'VARCHAR'
                AND regexp_full_match(written, ' *[+-]?\d+ *')
            WHEN 'money' THEN is_number OR kind = 'VARCHAR'
                AND regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        END, false) AS well_formed
    FROM read_members
),
converted_members AS (
    SELECT *,
        CASE WHEN member_kind IS NULL THEN if_absent WHEN well_formed THEN CASE form
            WHEN 'flag' THEN (CASE WHEN kind = 'VARCHAR' THEN written <> ''
                WHEN is_number THEN number <> 0
                ELSE kind <> 'NULL' AND written NOT IN ('false', '[]', '{}') END)::VARCHAR
            WHEN 'money'
            THEN try_cast(try_cast(written AS DECIMAL(38, 20)) AS DECIMAL(10, 2))::VARCHAR
            WHEN 'int' THEN try_cast(trunc(number) AS INT)::VARCHAR
            WHEN 'timestamp' THEN epoch_ms(try_cast(CASE WHEN number <> 0
                AND number BETWEEN -62135596800000 AND 253402300799999
                THEN number END AS BIGINT))::VARCHAR
            ELSE CASE
                WHEN form IN ('id', 'link')
                THEN lower('00000000-0000-0000-' || written[1:4] || '-' || written[5:16])
                WHEN member = 'role' THEN upper(replace(written, 'ß', 'SS'))
                ELSE written END
        END END AS value
    FROM formed_members
),
checked_members AS (
    SELECT export_name, line_no, position, member, value,
        CASE
            WHEN member_kind IS NULL THEN CASE
                WHEN export_name = 'brand_export' AND member IN ('barcode', 'name')
                THEN 'missing' END
            WHEN member_kind = 'NULL' THEN CASE
                WHEN form IN ('timestamp', 'money', 'int', 'link') OR member IN ('role', 'name')
                THEN 'null_value' END
            WHEN NOT well_formed THEN 'wrong_form'
            WHEN length(value) > max_length THEN 'too_long'
            WHEN value IS NULL AND (form IN ('money', 'int') OR form = 'timestamp' AND number <> 0)
            THEN 'out_of_range'
        END AS rule
    FROM converted_members
),
checked_objects AS (
    SELECT export_name, line_no, position,
        map_from_entries(list((member, value))) AS v,
        coalesce(list(member) FILTER (rule IS NOT NULL), []) AS bad_members
    FROM checked_members GROUP BY ALL
),
judged_lines AS (
    SELECT l.*, v, full_id IS NOT NULL AND bad_members = [] AS valid
    FROM identified_lines l LEFT JOIN checked_objects o
        ON o.export_name = l.export_name AND o.line_no = l.line_no AND position = -1
),
user_documents AS (
    SELECT line_no, delivered_on, doc, full_id, valid, _id,
        v['state'] AS state,
        v['createdDate']::TIMESTAMP AS createddate,
        v['lastLogin']::TIMESTAMP AS lastlogin,
        v['role'] AS role,
        v['active']::BOOLEAN AS active,
        v['signUpSource'] AS sign_up_source
    FROM judged_lines WHERE export_name = 'user_export'
),
brand_documents AS (
    SELECT line_no, delivered_on, doc, full_id, valid, _id,
        v['barcode'] AS barcode,
        v['brandCode'] AS brand_code,
        v['category'] AS category,
        v['categoryCode'] AS category_code,
        v['cpg'] AS cpg,
        v['topBrand']::BOOLEAN AS top_brand,
        v['name'] AS name
    FROM judged_lines WHERE export_name = 'brand_export'
),
receipt_documents AS (
    SELECT line_no, delivered_on, doc, full_id, valid, _id,
        v['userId'] AS user_id,
        v['purchaseDate']::TIMESTAMP AS purchase_date,
        v['dateScanned']::TIMESTAMP AS date_scanned,
        v['createDate']::TIMESTAMP AS create_date,
        v['modifyDate']::TIMESTAMP AS modify_date,
        v['finishedDate']::TIMESTAMP AS finished_date,
        v['pointsAwardedDate']::TIMESTAMP AS points_awarded_date,
        v['pointsEarned']::DECIMAL(10, 2) AS points_earned,
        v['bonusPointsEarned']::INT AS bonus_points_earned,
        v['bonusPointsEarnedReason'] AS bonus_points_reason,
        v['purchasedItemCount']::INT AS purchased_item_count,
        v['totalSpent']::DECIMAL(10, 2) AS total_spent,
        v['rewardsReceiptStatus'] AS rewards_receipt_status
    FROM judged_lines WHERE export_name = 'receipt_export'
),
entries AS (
    SELECT line_no, position,
        len(list_intersect(bad_members, ['barcode', 'description', 'category', 'brandCode']))
            AS bad_item_members,
        len(bad_members) = bad_item_members AS valid_line,
        v['barcode'] AS barcode,
        v['description'] AS description,
        v['category'] AS category,
        v['brandCode'] AS brand_code,
        v['finalPrice']::DECIMAL(10, 2) AS final_price,
        v['itemPrice']::DECIMAL(10, 2) AS item_price,
        v['quantityPurchased']::INT AS quantity_purchased,
        v['userFlaggedBarcode'] AS user_flagged_barcode,
        v['userFlaggedNewItem']::BOOLEAN AS user_flagged_new_item,
        v['userFlaggedPrice']::DECIMAL(10, 2) AS user_flagged_price,
        v['userFlaggedQuantity']::INT AS user_flagged_quantity,
        v['needsReview']::BOOLEAN AS needs_review,
        v['rewardsGroup'] AS rewards_group,
        v['rewardsProductPartnerId'] AS rewards_product_partner_id
    FROM checked_objects WHERE position >= 0
)
