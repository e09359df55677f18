WITH texts AS (
    SELECT _id AS item_id,
        regexp_replace(' ' || lower(description) || ' ', ' +', ' ', 'g') AS padded
    FROM dim_items WHERE brand_id IS NULL
),
names AS (
    SELECT _id, name, regexp_replace(' ' || lower(name) || ' ', ' +', ' ', 'g') AS phrase
    FROM dim_brands
)
SELECT item_id, _id AS brand_id, name AS brand_name,
    (count(*) OVER (PARTITION BY item_id))::INT AS matching_brands
FROM texts JOIN names ON phrase <> ' ' AND contains(padded, phrase)
QUALIFY row_number() OVER (
    PARTITION BY item_id
    ORDER BY len(string_split(phrase, ' ')) DESC, instr(padded, phrase), _id) = 1
