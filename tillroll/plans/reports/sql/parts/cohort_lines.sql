-- Common table expressions: the newest users' lines of stored brands.
-- include plans/sql/branded_lines.sql
, cohort AS (
    SELECT _id AS user_id FROM dim_users
    QUALIFY createddate >= max(createddate) OVER () - INTERVAL 6 MONTH
),
cohort_lines AS (SELECT * FROM branded SEMI JOIN cohort USING (user_id) WHERE brand_stored)
