WITH
-- include sources/sql/parsed_exports.sql
, codes AS (
    SELECT brand_code, count(*) AS entries, lower(trim(brand_code, ' ')) AS plain
    FROM entries ANTI JOIN dim_brands USING (brand_code) WHERE brand_code <> '' GROUP BY brand_code
),
names AS (SELECT _id, name, lower(trim(name, ' ')) AS plain FROM dim_brands),
-- levenshtein counts bytes, so a pair's other characters stand in as capitals, which neither has.
pairs AS (
    SELECT brand_code, _id, name, c.plain AS a, n.plain AS b,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
        regexp_replace(c.plain || n.plain, '[[:ascii:]]', '', 'g') AS others
    FROM codes c JOIN names n ON length(n.plain) BETWEEN length(c.plain) - 2 AND length(c.plain) + 2
),
closest AS (
    SELECT brand_code, _id AS brand_id, name AS brand_name,
        levenshtein(translate(a, others, capitals), translate(b, others, capitals))::INT AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY brand_code ORDER BY distance, _id) = 1
)
SELECT brand_code, entries, brand_id, brand_name, distance
FROM codes LEFT JOIN closest USING (brand_code)
