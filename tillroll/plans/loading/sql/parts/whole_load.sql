-- Common table expressions: all five loads, each seeing what the earlier ones inserted.
-- include plans/loading/sql/parts/dimension_load.sql
, known_users AS (FROM loaded_users), known_brands AS (FROM loaded_brands),
-- include plans/loading/sql/parts/fact_load.sql
