-- Consecutive current plans of a store whose smallest cluster id differs.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur)),
sc AS (SELECT pc.pid, pc.store_id, MIN(pc.cluster_id) AS c, cur.start_date FROM pc JOIN cur ON cur.pid = pc.pid
       GROUP BY pc.pid, pc.store_id, cur.start_date),
o AS (SELECT store_id, pid, c,
             LAG(pid) OVER (PARTITION BY store_id ORDER BY start_date, pid) AS fp,
             LAG(c) OVER (PARTITION BY store_id ORDER BY start_date, pid) AS fc FROM sc)
SELECT store_id, fp AS from_pid, pid AS to_pid, fc AS from_cluster_id, c AS to_cluster_id
FROM o WHERE fp IS NOT NULL AND fc IS DISTINCT FROM c
