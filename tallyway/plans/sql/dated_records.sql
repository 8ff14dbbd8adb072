-- The daily records with their date, which is null if there is no such day.
SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date
FROM daily_records
