-- Seven-day grid dates from the first to the last sales date that carry no sales row.
WITH b AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM store_sales),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS d FROM b)
SELECT d AS missing_date FROM g WHERE d NOT IN (SELECT date FROM store_sales)
