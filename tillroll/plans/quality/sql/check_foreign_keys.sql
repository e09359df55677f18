WITH
-- include plans/quality/sql/parts/foreign_keys.sql
SELECT child_table, k.child_column,
    count(l.child_column) AS child_rows,
    count(l.child_column) - count(value) AS null_rows,
    count(value) FILTER (NOT found) AS dangling_rows,
    count(DISTINCT value) FILTER (NOT found) AS missing_parents,
    dangling_rows = 0 AS passed
FROM foreign_keys k LEFT JOIN links l ON l.child_column = k.child_column GROUP BY 1, 2
