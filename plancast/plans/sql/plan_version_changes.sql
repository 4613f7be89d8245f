-- Cells added, removed and changed between each plan's newest export and the one it replaced.
WITH v AS (SELECT pid, plan_descr,
             row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
           FROM plan_digest),
pairs AS (SELECT n.plan_descr, n.pid AS new_pid, o.pid AS old_pid FROM v n JOIN v o
          ON n.plan_descr IS NOT DISTINCT FROM o.plan_descr AND n.rn = 1 AND o.rn = 2),
nc AS (SELECT p.new_pid AS k, s.date, s.item_id, s.store_id, SUM(s.planned_sales) AS val
       FROM pairs p JOIN plan_sales s ON s.pid = p.new_pid GROUP BY ALL),
oc AS (SELECT p.new_pid AS k, s.date, s.item_id, s.store_id, SUM(s.planned_sales) AS val
       FROM pairs p JOIN plan_sales s ON s.pid = p.old_pid GROUP BY ALL),
cmp AS (SELECT COALESCE(nc.k, oc.k) AS k, nc.date AS nd, oc.date AS od, nc.val AS nv, oc.val AS ov
        FROM nc FULL OUTER JOIN oc ON nc.k = oc.k AND nc.date = oc.date AND nc.item_id = oc.item_id AND nc.store_id = oc.store_id),
counts AS (SELECT k, COUNT(*) FILTER (WHERE od IS NULL) AS added, COUNT(*) FILTER (WHERE nd IS NULL) AS removed,
                  COUNT(*) FILTER (WHERE nd IS NOT NULL AND od IS NOT NULL AND nv IS DISTINCT FROM ov) AS changed
           FROM cmp GROUP BY k),
tot AS (SELECT pid, SUM(planned_sales) AS total FROM plan_sales GROUP BY pid)
SELECT p.plan_descr, p.new_pid, p.old_pid,
       CAST(COALESCE(c.added, 0) AS BIGINT) AS cells_added, CAST(COALESCE(c.removed, 0) AS BIGINT) AS cells_removed,
       CAST(COALESCE(c.changed, 0) AS BIGINT) AS cells_changed,
       CAST(COALESCE(tn.total, 0) AS DECIMAL(38,10)) AS new_total, CAST(COALESCE(t_o.total, 0) AS DECIMAL(38,10)) AS old_total
FROM pairs p LEFT JOIN counts c ON c.k = p.new_pid
LEFT JOIN tot tn ON tn.pid = p.new_pid LEFT JOIN tot t_o ON t_o.pid = p.old_pid
