-- Per item: error of the forecast and of last year's sales of the same ISO week, over the
-- stores and weeks that have all three.
WITH f AS (
  SELECT item_id, store_id, isoyear(date) AS y, week(date) AS w, SUM(forecast) AS v FROM forecast GROUP BY ALL),
s AS (
  SELECT item_id, store_id, isoyear(date) AS y, week(date) AS w, SUM(sales) AS v FROM store_sales GROUP BY ALL),
cells AS (
  SELECT f.item_id, ABS(f.v - s.v) AS fe, ABS(b.v - s.v) AS be
  FROM f JOIN s USING (item_id, store_id, y, w)
  JOIN s b ON b.item_id = s.item_id AND b.store_id = s.store_id AND b.y = s.y - 1 AND b.w = s.w
  WHERE f.v IS NOT NULL AND s.v IS NOT NULL AND b.v IS NOT NULL)
SELECT item_id, COUNT(*) AS cells, CAST(SUM(fe) AS BIGINT) AS forecast_error,
  CAST(SUM(be) AS BIGINT) AS baseline_error, CAST(SUM(be) - SUM(fe) AS BIGINT) AS value_added
FROM cells GROUP BY item_id
