-- Common table expressions: the receipt export alone, loaded into the stored tables.
-- include sources/sql/parsed_exports.sql
,
-- include plans/loading/sql/parts/stored_start.sql
, known_users AS (FROM dim_users), known_brands AS (FROM dim_brands),
-- include plans/loading/sql/parts/fact_load.sql
