-- Null, overlong, unparseable and reversed values of the digest and clusters.
WITH d AS (
  SELECT *,
         CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN try_strptime(start_date, '%Y%m%d') END AS sd,
         CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d') END AS ed,
         CASE WHEN regexp_full_match(timestamp, '[0-9]{14}') THEN try_strptime(timestamp, '%Y%m%d%H%M%S') END AS ts
  FROM plan_digest)
SELECT 'digest_timestamp_null' AS rule, COUNT(*) FILTER (WHERE timestamp IS NULL) AS rows FROM d
UNION ALL SELECT 'digest_start_null', COUNT(*) FILTER (WHERE start_date IS NULL) FROM d
UNION ALL SELECT 'digest_end_null', COUNT(*) FILTER (WHERE end_date IS NULL) FROM d
UNION ALL SELECT 'digest_descr_long', COUNT(*) FILTER (WHERE length(plan_descr) > 255) FROM d
UNION ALL SELECT 'cluster_descr_long', COUNT(*) FILTER (WHERE length(cluster_descr) > 255) FROM plan_clusters
UNION ALL SELECT 'digest_bad_date', COUNT(*) FILTER (WHERE (start_date IS NOT NULL AND sd IS NULL)
                                                      OR (end_date IS NOT NULL AND ed IS NULL)
                                                      OR (timestamp IS NOT NULL AND ts IS NULL)) FROM d
UNION ALL SELECT 'digest_reversed', COUNT(*) FILTER (WHERE sd > ed) FROM d
