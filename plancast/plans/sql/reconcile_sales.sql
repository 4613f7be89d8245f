-- Per current plan: sales in its week numbers, the part matched by its cells, and planned volume without sales.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur)),
per AS (SELECT pid, plan_descr, CAST(try_strptime(start_date, '%Y%m%d') AS DATE) AS sd,
               CAST(try_strptime(end_date, '%Y%m%d') AS DATE) AS ed FROM cur),
per2 AS (SELECT * FROM per WHERE sd <= ed),
wk AS (SELECT DISTINCT pid, weekofyear(CAST(d AS DATE)) AS w
       FROM (SELECT pid, unnest(generate_series(sd, ed, INTERVAL 1 DAY)) AS d FROM per2)),
sl AS (SELECT *, weekofyear(date) AS w FROM store_sales WHERE date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'),
cells AS (SELECT DISTINCT pid, weekofyear(date) AS w, item_id, store_id FROM ps),
inw AS (SELECT wk.pid, SUM(sl.sales) AS s FROM wk JOIN sl ON sl.w = wk.w GROUP BY wk.pid),
mat AS (SELECT c.pid, SUM(sl.sales) AS s FROM cells c JOIN wk ON wk.pid = c.pid AND wk.w = c.w
        JOIN sl ON sl.w = c.w AND sl.item_id = c.item_id AND sl.store_id = c.store_id GROUP BY c.pid),
pws AS (SELECT p.pid, SUM(p.planned_sales) AS v FROM ps p
        WHERE NOT EXISTS (SELECT 1 FROM wk JOIN sl ON sl.w = wk.w
                          WHERE wk.pid = p.pid AND wk.w = weekofyear(p.date) AND sl.item_id = p.item_id AND sl.store_id = p.store_id)
        GROUP BY p.pid)
SELECT per2.pid, per2.plan_descr, CAST(COALESCE(inw.s, 0) AS BIGINT) AS sales_in_weeks,
       CAST(COALESCE(mat.s, 0) AS BIGINT) AS matched_sales,
       CAST(COALESCE(inw.s, 0) - COALESCE(mat.s, 0) AS BIGINT) AS unmatched_sales,
       CAST(ROUND(COALESCE(pws.v, 0), 2) AS DECIMAL(31,2)) AS planned_without_sales
FROM per2 LEFT JOIN inw ON inw.pid = per2.pid LEFT JOIN mat ON mat.pid = per2.pid LEFT JOIN pws ON pws.pid = per2.pid
