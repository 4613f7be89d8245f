-- Per store, seven-day grid dates between its first and last sales date with no row of that store.
WITH b AS (SELECT store_id, MIN(date) AS lo, MAX(date) AS hi FROM store_sales GROUP BY store_id),
g AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS d FROM b)
SELECT g.store_id, g.d AS missing_date FROM g
WHERE NOT EXISTS (SELECT 1 FROM store_sales s WHERE s.store_id = g.store_id AND s.date = g.d)
