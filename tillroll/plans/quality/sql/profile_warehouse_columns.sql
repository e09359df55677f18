WITH profiles (table_name, columns) AS (
    SELECT 'dim_users', to_json(p) FROM (SELECT
        -- include plans/quality/sql/parts/column_counts.sql
        FROM dim_users) p
    UNION ALL SELECT 'dim_brands', to_json(p) FROM (SELECT
        -- include plans/quality/sql/parts/column_counts.sql
        FROM dim_brands) p
    UNION ALL SELECT 'dim_items', to_json(p) FROM (SELECT
        -- include plans/quality/sql/parts/column_counts.sql
        FROM dim_items) p
    UNION ALL SELECT 'fact_receipts', to_json(p) FROM (SELECT
        -- include plans/quality/sql/parts/column_counts.sql
        FROM fact_receipts) p
    UNION ALL SELECT 'fact_receipt_items', to_json(p) FROM (SELECT
        -- include plans/quality/sql/parts/column_counts.sql
        FROM fact_receipt_items) p
),
counted AS (
    SELECT table_name, unnest(json_keys(columns)) AS column_name,
        unnest(json_extract(columns, '$.*'))::BIGINT[] AS counts
    FROM profiles
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[2] - counts[3] AS empty_count, counts[4] AS distinct_count,
    null_count / nullif(row_count, 0) AS null_share
FROM counted
