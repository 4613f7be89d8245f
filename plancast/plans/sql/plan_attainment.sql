-- Planned against actual sales of the same dated cells per current plan and week.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur)),
cells AS (SELECT DISTINCT pid, date, item_id, store_id FROM ps),
act AS (SELECT c.pid, c.date, SUM(s.sales) AS actual FROM cells c JOIN store_sales s
        ON s.date = c.date AND s.item_id = c.item_id AND s.store_id = c.store_id GROUP BY c.pid, c.date),
pl AS (SELECT pid, date, ROUND(SUM(planned_sales), 2) AS planned FROM ps GROUP BY pid, date)
SELECT pl.pid, pl.date, CAST(pl.planned AS DECIMAL(31,2)) AS planned, CAST(act.actual AS BIGINT) AS actual
FROM pl JOIN act ON act.pid = pl.pid AND act.date = pl.date
