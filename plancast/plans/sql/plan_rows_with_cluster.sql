-- Current plan rows with the store's cluster under the same plan.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur))
SELECT ps.pid, ps.date, ps.item_id, ps.store_id, ps.planned_sales, pc.cluster_id, pc.cluster_descr
FROM ps JOIN pc ON pc.pid = ps.pid AND pc.store_id = ps.store_id
