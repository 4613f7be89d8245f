-- Growth per current plan, cluster and item.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur)),
pw AS (SELECT pid, date, item_id, store_id, planned_sales, weekofyear(date) AS w FROM ps WHERE date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'),
sw AS (SELECT date, item_id, store_id, sales, weekofyear(date) AS w FROM store_sales WHERE date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'),
pairs AS (SELECT pw.pid, pw.store_id, pw.item_id, pw.planned_sales, sw.sales
          FROM pw JOIN sw ON pw.w = sw.w AND pw.item_id = sw.item_id AND pw.store_id = sw.store_id)
SELECT pairs.pid, pc.cluster_descr, pairs.item_id AS s_item_id,
       CAST(ROUND(SUM(pairs.planned_sales), 2) - SUM(pairs.sales) AS DECIMAL(32,2)) AS growth
FROM pairs JOIN pc ON pc.pid = pairs.pid AND pc.store_id = pairs.store_id
GROUP BY pairs.pid, pc.cluster_descr, pairs.item_id
