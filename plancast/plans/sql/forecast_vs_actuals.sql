-- Forecast against actual sales per date over cells where both sums exist.
WITH f AS (SELECT date, item_id, store_id, SUM(forecast) AS f FROM forecast GROUP BY ALL HAVING SUM(forecast) IS NOT NULL),
s AS (SELECT date, item_id, store_id, SUM(sales) AS s FROM store_sales GROUP BY ALL HAVING SUM(sales) IS NOT NULL)
SELECT f.date, COUNT(*) AS cells, CAST(SUM(f.f) AS BIGINT) AS forecast_total, CAST(SUM(s.s) AS BIGINT) AS sales_total,
       CAST(SUM(ABS(f.f - s.s)) AS BIGINT) AS abs_error
FROM f JOIN s ON f.date = s.date AND f.item_id = s.item_id AND f.store_id = s.store_id GROUP BY f.date
