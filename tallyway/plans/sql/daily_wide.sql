-- Daily counts with calendar and weather.
SELECT year, month, day(date)::INT AS day, site_id, dir1, dir2, total, day_type, weekday, date,
       rain, snow, temp_min, temp_max, temp_7, temp_19
FROM {{typed_days}} JOIN {{weather_table}} USING (date)
