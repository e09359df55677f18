-- Common table expressions: a load that starts from the stored tables.
start_users AS (FROM dim_users),
start_brands AS (FROM dim_brands),
start_items AS (FROM dim_items),
start_receipts AS (FROM fact_receipts)
