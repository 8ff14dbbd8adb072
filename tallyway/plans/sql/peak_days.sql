-- Each site's ten busiest days of every year.
SELECT site_id, year(date)::INT AS year,
       (row_number() OVER (PARTITION BY site_id, year(date) ORDER BY total DESC, date))::INT AS rank,
       date, total, day_type, temp_max, rain
FROM {{daily_counts}} LEFT JOIN {{calendar_table}} USING (date) LEFT JOIN {{weather_table}} USING (date)
QUALIFY rank <= 10
