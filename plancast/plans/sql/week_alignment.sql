-- Every current plan row paired with every sales row of the same ISO week number, item and store.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur)),
p AS (SELECT pid, date, item_id, store_id, planned_sales FROM ps WHERE date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'),
s AS (SELECT date, item_id, store_id, sales FROM store_sales WHERE date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31')
SELECT p.pid, p.date AS planned_sales_date, p.item_id AS ps_item_id, p.store_id AS ps_store_id, p.planned_sales,
       CAST(weekofyear(p.date) AS INTEGER) AS year_week,
       CAST(isoyear(p.date) AS VARCHAR) || lpad(CAST(weekofyear(p.date) AS VARCHAR), 2, '0') AS weekid,
       s.date AS sales_date, s.item_id AS s_item_id, s.store_id AS s_store_id, s.sales,
       CAST(weekofyear(s.date) AS INTEGER) AS s_year_week
FROM p JOIN s ON weekofyear(p.date) = weekofyear(s.date) AND p.item_id = s.item_id AND p.store_id = s.store_id
