-- Planned, forecast and actual sales per place (all, region, store) and period (quarter, all
-- dates), each level computed from the rows themselves.
WITH cur AS (
  SELECT pid FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
facts AS (
  SELECT date, store_id, planned_sales AS p, NULL AS f, NULL AS s FROM plan_sales WHERE pid IN (SELECT pid FROM cur)
  UNION ALL SELECT date, store_id, NULL, forecast, NULL FROM forecast
  UNION ALL SELECT date, store_id, NULL, NULL, sales FROM store_sales),
placed AS (
  SELECT year(date) || '' || quarter(date) AS q, lower(trim(r.region)) AS region, CAST(facts.store_id AS BIGINT) AS store_id, p, f, s
  FROM facts LEFT JOIN stores r ON r.store_id = facts.store_id),
periods AS (SELECT * FROM placed UNION ALL SELECT NULL, region, store_id, p, f, s FROM placed),
places AS (
  SELECT 'store' AS level, * FROM periods
  UNION ALL SELECT 'region', q, region, NULL, p, f, s FROM periods
  UNION ALL SELECT 'all', q, NULL, NULL, p, f, s FROM periods)
SELECT level, q AS quarterid, region, store_id, CAST(ROUND(SUM(p), 2) AS DECIMAL(31,2)) AS planned,
  CAST(SUM(f) AS BIGINT) AS forecast, CAST(SUM(s) AS BIGINT) AS sales
FROM places GROUP BY level, q, region, store_id
