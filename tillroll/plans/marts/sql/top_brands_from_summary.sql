-- include plans/reports/sql/top_brands_latest_month.sql
