-- Rows and rounded planned total per current export.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur))
SELECT ps.pid, cur.plan_descr, COUNT(*) AS rows, CAST(ROUND(SUM(ps.planned_sales), 2) AS DECIMAL(31,2)) AS total_planned_sales
FROM ps JOIN cur ON cur.pid = ps.pid GROUP BY ps.pid, cur.plan_descr
