-- The daily counts within the calendar, with year, month, weekday and day type.
SELECT *, year(date)::INT AS year, month(date)::INT AS month
FROM {{daily_counts}} JOIN {{calendar_table}} USING (date)
