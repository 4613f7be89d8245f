-- Distinct stores per current plan against 30 expected, plus the overall total.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur)),
per AS (SELECT cur.pid, COUNT(DISTINCT pc.store_id) AS stores FROM cur LEFT JOIN pc ON pc.pid = cur.pid GROUP BY cur.pid),
r AS (SELECT pid, CAST(stores AS BIGINT) AS stores, CAST(30 AS BIGINT) AS expected FROM per
      UNION ALL
      SELECT NULL, (SELECT COUNT(*) FROM (SELECT DISTINCT pid, store_id FROM pc WHERE store_id IS NOT NULL)),
             CAST(30 * (SELECT COUNT(*) FROM cur) AS BIGINT))
SELECT pid, stores, expected,
       CASE WHEN stores = expected THEN 'ok' WHEN stores < expected THEN 'short' ELSE 'over' END AS status
FROM r
