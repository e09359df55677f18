WITH RECURSIVE
-- include sources/sql/parsed_exports.sql
,
-- include plans/loading/sql/parts/stored_start.sql
,
-- include plans/loading/sql/parts/dimension_load.sql
SELECT * FROM loaded_brands
