WITH
-- include sources/sql/parsed_exports.sql
, versions AS (FROM dim_users UNION ALL BY NAME FROM user_documents WHERE valid)
SELECT _id, state, createddate, max(v.lastlogin) OVER same_user AS lastlogin,
    role, active, sign_up_source,
    CASE WHEN line_no IS NOT NULL THEN 'inserted'
        WHEN v.lastlogin IS DISTINCT FROM max(v.lastlogin) OVER same_user THEN 'updated'
        ELSE 'kept' END AS action
FROM versions v
WINDOW same_user AS (PARTITION BY _id)
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_no NULLS FIRST) = 1
