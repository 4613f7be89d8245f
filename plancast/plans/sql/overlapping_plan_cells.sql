-- Cells planned by two or more current exports.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur))
SELECT date, item_id, store_id, COUNT(DISTINCT pid) AS plans, COUNT(*) AS rows
FROM ps GROUP BY date, item_id, store_id HAVING COUNT(DISTINCT pid) >= 2
