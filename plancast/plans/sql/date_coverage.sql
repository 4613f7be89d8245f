-- First and last date, missing days and repeated dates per dated fact table.
SELECT 'plan_sales' AS table_name, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(date_diff('day', MIN(date), MAX(date)) + 1 - COUNT(DISTINCT date) AS BIGINT) AS missing_days,
       CAST(COUNT(*) - COUNT(DISTINCT date) AS BIGINT) AS duplicate_dates FROM plan_sales
UNION ALL
SELECT 'forecast', MIN(date), MAX(date), CAST(date_diff('day', MIN(date), MAX(date)) + 1 - COUNT(DISTINCT date) AS BIGINT),
       CAST(COUNT(*) - COUNT(DISTINCT date) AS BIGINT) FROM forecast
UNION ALL
SELECT 'store_sales', MIN(date), MAX(date), CAST(date_diff('day', MIN(date), MAX(date)) + 1 - COUNT(DISTINCT date) AS BIGINT),
       CAST(COUNT(*) - COUNT(DISTINCT date) AS BIGINT) FROM store_sales
