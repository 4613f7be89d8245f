-- Digest text parsed to a timestamp and dates, with the first load problem.
WITH t AS (
  SELECT pid,
         CASE WHEN regexp_full_match(timestamp, '[0-9]{14}') THEN try_strptime(timestamp, '%Y%m%d%H%M%S') END AS ts,
         CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN CAST(try_strptime(start_date, '%Y%m%d') AS DATE) END AS sd,
         CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN CAST(try_strptime(end_date, '%Y%m%d') AS DATE) END AS ed,
         plan_descr
  FROM plan_digest)
SELECT pid, ts AS timestamp, sd AS start_date, ed AS end_date, plan_descr,
       CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN sd IS NULL OR ed IS NULL THEN 'bad_date'
            WHEN sd > ed THEN 'reversed' END AS problem
FROM t
