-- Plan sums against the previous ISO year's sales sums of the same week, per plan and cluster.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur)),
p AS (SELECT pid, item_id, store_id, isoyear(date) AS y, weekofyear(date) AS w, SUM(planned_sales) AS planned
      FROM ps WHERE date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31' GROUP BY ALL),
s AS (SELECT item_id, store_id, isoyear(date) AS y, weekofyear(date) AS w, SUM(sales) AS sales
      FROM store_sales WHERE date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31' GROUP BY ALL),
m AS (SELECT p.pid, p.store_id, p.planned, s.sales FROM p JOIN s
      ON p.item_id = s.item_id AND p.store_id = s.store_id AND p.w = s.w AND s.y = p.y - 1)
SELECT m.pid, cur.plan_descr, pc.cluster_descr,
       CAST(ROUND(SUM(m.planned), 2) AS DECIMAL(31,2)) AS total_planned_sales, CAST(SUM(m.sales) AS BIGINT) AS total_sales
FROM m JOIN pc ON pc.pid = m.pid AND pc.store_id = m.store_id JOIN cur ON cur.pid = m.pid
GROUP BY m.pid, cur.plan_descr, pc.cluster_descr
