-- Sales rows inside the calendar with ISO week number and week id.
SELECT date, item_id, store_id, sales, CAST(weekofyear(date) AS INTEGER) AS year_week,
       CAST(isoyear(date) AS VARCHAR) || lpad(CAST(weekofyear(date) AS VARCHAR), 2, '0') AS weekid
FROM store_sales WHERE date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
