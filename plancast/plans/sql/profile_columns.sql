-- Row count, type and non-null count of every raw column.
SELECT 'plan_digest' AS table_name, 'pid' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT("pid") AS non_null FROM plan_digest
UNION ALL
SELECT 'plan_digest' AS table_name, 'timestamp' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT("timestamp") AS non_null FROM plan_digest
UNION ALL
SELECT 'plan_digest' AS table_name, 'start_date' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT("start_date") AS non_null FROM plan_digest
UNION ALL
SELECT 'plan_digest' AS table_name, 'end_date' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT("end_date") AS non_null FROM plan_digest
UNION ALL
SELECT 'plan_digest' AS table_name, 'plan_descr' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT("plan_descr") AS non_null FROM plan_digest
UNION ALL
SELECT 'plan_clusters' AS table_name, 'pid' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT("pid") AS non_null FROM plan_clusters
UNION ALL
SELECT 'plan_clusters' AS table_name, 'store_id' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("store_id") AS non_null FROM plan_clusters
UNION ALL
SELECT 'plan_clusters' AS table_name, 'cluster_id' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("cluster_id") AS non_null FROM plan_clusters
UNION ALL
SELECT 'plan_clusters' AS table_name, 'cluster_descr' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT("cluster_descr") AS non_null FROM plan_clusters
UNION ALL
SELECT 'plan_sales' AS table_name, 'pid' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT("pid") AS non_null FROM plan_sales
UNION ALL
SELECT 'plan_sales' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) AS rows, COUNT("date") AS non_null FROM plan_sales
UNION ALL
SELECT 'plan_sales' AS table_name, 'item_id' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("item_id") AS non_null FROM plan_sales
UNION ALL
SELECT 'plan_sales' AS table_name, 'store_id' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("store_id") AS non_null FROM plan_sales
UNION ALL
SELECT 'plan_sales' AS table_name, 'planned_sales' AS column_name, 'decimal(28,10)' AS data_type, COUNT(*) AS rows, COUNT("planned_sales") AS non_null FROM plan_sales
UNION ALL
SELECT 'forecast' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) AS rows, COUNT("date") AS non_null FROM forecast
UNION ALL
SELECT 'forecast' AS table_name, 'item_id' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("item_id") AS non_null FROM forecast
UNION ALL
SELECT 'forecast' AS table_name, 'store_id' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("store_id") AS non_null FROM forecast
UNION ALL
SELECT 'forecast' AS table_name, 'forecast' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("forecast") AS non_null FROM forecast
UNION ALL
SELECT 'store_sales' AS table_name, 'date' AS column_name, 'date' AS data_type, COUNT(*) AS rows, COUNT("date") AS non_null FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'item_id' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("item_id") AS non_null FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'store_id' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("store_id") AS non_null FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'sales' AS column_name, 'int' AS data_type, COUNT(*) AS rows, COUNT("sales") AS non_null FROM store_sales
