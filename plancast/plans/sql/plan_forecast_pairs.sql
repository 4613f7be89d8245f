-- Current plan rows paired with forecast rows of the same cell.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur))
SELECT ps.pid, ps.date, ps.item_id, ps.store_id, ps.planned_sales, f.forecast FROM ps JOIN forecast f ON ps.date = f.date AND ps.item_id = f.item_id AND ps.store_id = f.store_id
