-- Fact rows whose (date, item, store) key is on two or more rows of their table.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur)),
f AS (SELECT 'plan_sales' AS t, date, item_id, store_id, CAST(planned_sales AS DECIMAL(28,10)) AS value FROM ps
      UNION ALL SELECT 'forecast', date, item_id, store_id, CAST(forecast AS DECIMAL(28,10)) FROM forecast
      UNION ALL SELECT 'store_sales', date, item_id, store_id, CAST(sales AS DECIMAL(28,10)) FROM store_sales)
SELECT t AS table_name, date, item_id, store_id, value, COUNT(*) OVER (PARTITION BY t, date, item_id, store_id) AS copies
FROM f QUALIFY copies > 1
