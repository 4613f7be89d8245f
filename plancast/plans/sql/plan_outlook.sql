-- Sales up to 18 May 2025 plus later forecast against planned sales, per current plan and
-- cluster name; each cluster's cells are listed one by one.
WITH cur AS (
  SELECT pid, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
cells AS (
  SELECT p.pid, k.cluster_descr, p.date, p.item_id, p.store_id, SUM(p.planned_sales) AS planned
  FROM plan_sales p JOIN cur USING (pid)
  JOIN (SELECT DISTINCT pid, store_id, cluster_descr FROM plan_clusters) k ON k.pid = p.pid AND k.store_id = p.store_id
  GROUP BY ALL),
sold AS (
  SELECT c.pid, c.cluster_descr, SUM(s.sales) AS v FROM cells c
  JOIN store_sales s USING (date, item_id, store_id) WHERE c.date <= DATE '2025-05-18' GROUP BY ALL),
expected AS (
  SELECT c.pid, c.cluster_descr, SUM(f.forecast) AS v FROM cells c
  JOIN forecast f USING (date, item_id, store_id) WHERE c.date > DATE '2025-05-18' GROUP BY ALL),
planned AS (SELECT pid, cluster_descr, CAST(ROUND(SUM(planned), 2) AS DECIMAL(31,2)) AS v FROM cells GROUP BY ALL)
SELECT p.pid, cur.plan_descr, p.cluster_descr, p.v AS planned,
  CAST(COALESCE(s.v, 0) AS BIGINT) AS sold, CAST(COALESCE(e.v, 0) AS BIGINT) AS expected,
  CAST(COALESCE(s.v, 0) + COALESCE(e.v, 0) - p.v AS DECIMAL(32,2)) AS gap
FROM planned p JOIN cur USING (pid)
LEFT JOIN sold s ON s.pid = p.pid AND s.cluster_descr IS NOT DISTINCT FROM p.cluster_descr
LEFT JOIN expected e ON e.pid = p.pid AND e.cluster_descr IS NOT DISTINCT FROM p.cluster_descr
