-- Rows whose references would break each warehouse foreign key.
SELECT 'cluster_pid' AS constraint_name, COUNT(*) AS orphan_rows FROM plan_clusters c
WHERE c.pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plan_digest d WHERE d.pid = c.pid)
UNION ALL
SELECT 'sales_pid', COUNT(*) FROM plan_sales s
WHERE s.pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plan_digest d WHERE d.pid = s.pid)
UNION ALL
SELECT 'sales_cluster', COUNT(*) FROM plan_sales s
WHERE s.pid IS NOT NULL AND s.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM plan_clusters c WHERE c.pid = s.pid AND c.store_id = s.store_id)
UNION ALL
SELECT 'plan_date', COUNT(*) FROM plan_sales WHERE date IS NOT NULL AND NOT (date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31')
UNION ALL
SELECT 'forecast_date', COUNT(*) FROM forecast WHERE date IS NOT NULL AND NOT (date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31')
UNION ALL
SELECT 'actual_date', COUNT(*) FROM store_sales WHERE date IS NOT NULL AND NOT (date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31')
