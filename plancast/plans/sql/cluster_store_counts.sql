-- Distinct stores and rows per current plan and cluster name.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur))
SELECT pid, cluster_descr, COUNT(DISTINCT store_id) AS stores, COUNT(*) AS rows FROM pc GROUP BY pid, cluster_descr
