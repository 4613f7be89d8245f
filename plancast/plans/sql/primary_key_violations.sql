-- Key values with a null part or on more than one row, per table.
WITH cur AS (
  SELECT pid, timestamp, start_date, end_date, plan_descr FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_descr ORDER BY timestamp DESC NULLS LAST, pid DESC) AS rn
    FROM plan_digest) WHERE rn = 1),
ps AS (SELECT * FROM plan_sales WHERE pid IN (SELECT pid FROM cur)),
pc AS (SELECT * FROM plan_clusters WHERE pid IN (SELECT pid FROM cur))
SELECT 'plan_digest' AS table_name, concat_ws('|', COALESCE(CAST(pid AS VARCHAR), 'NULL')) AS key_value,
       CASE WHEN pid IS NULL THEN 'null' ELSE 'repeated' END AS kind, COUNT(*) AS rows
FROM plan_digest GROUP BY pid HAVING COUNT(*) > 1 OR pid IS NULL
UNION ALL
SELECT 'plan_clusters' AS table_name, concat_ws('|', COALESCE(CAST(pid AS VARCHAR), 'NULL'), COALESCE(CAST(store_id AS VARCHAR), 'NULL')) AS key_value,
       CASE WHEN pid IS NULL OR store_id IS NULL THEN 'null' ELSE 'repeated' END AS kind, COUNT(*) AS rows
FROM pc GROUP BY pid, store_id HAVING COUNT(*) > 1 OR pid IS NULL OR store_id IS NULL
UNION ALL
SELECT 'plan_sales' AS table_name, concat_ws('|', COALESCE(CAST(date AS VARCHAR), 'NULL'), COALESCE(CAST(item_id AS VARCHAR), 'NULL'), COALESCE(CAST(store_id AS VARCHAR), 'NULL')) AS key_value,
       CASE WHEN date IS NULL OR item_id IS NULL OR store_id IS NULL THEN 'null' ELSE 'repeated' END AS kind, COUNT(*) AS rows
FROM ps GROUP BY date, item_id, store_id HAVING COUNT(*) > 1 OR date IS NULL OR item_id IS NULL OR store_id IS NULL
UNION ALL
SELECT 'forecast' AS table_name, concat_ws('|', COALESCE(CAST(date AS VARCHAR), 'NULL'), COALESCE(CAST(item_id AS VARCHAR), 'NULL'), COALESCE(CAST(store_id AS VARCHAR), 'NULL')) AS key_value,
       CASE WHEN date IS NULL OR item_id IS NULL OR store_id IS NULL THEN 'null' ELSE 'repeated' END AS kind, COUNT(*) AS rows
FROM forecast GROUP BY date, item_id, store_id HAVING COUNT(*) > 1 OR date IS NULL OR item_id IS NULL OR store_id IS NULL
UNION ALL
SELECT 'store_sales' AS table_name, concat_ws('|', COALESCE(CAST(date AS VARCHAR), 'NULL'), COALESCE(CAST(item_id AS VARCHAR), 'NULL'), COALESCE(CAST(store_id AS VARCHAR), 'NULL')) AS key_value,
       CASE WHEN date IS NULL OR item_id IS NULL OR store_id IS NULL THEN 'null' ELSE 'repeated' END AS kind, COUNT(*) AS rows
FROM store_sales GROUP BY date, item_id, store_id HAVING COUNT(*) > 1 OR date IS NULL OR item_id IS NULL OR store_id IS NULL
