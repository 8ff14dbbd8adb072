-- Relative traffic by day type, temperature band and precipitation.
WITH ratios AS (
    SELECT date, day_type, total / avg(total) OVER (PARTITION BY site_id, year, day_type) AS ratio
    FROM {{typed_days}} WHERE total > 0
)
SELECT day_type, (floor(temp_max / 5) * 5)::INT AS temp_band,
       CASE WHEN snow > 0 THEN 'snow' WHEN rain > 0 THEN 'rain' ELSE 'dry' END AS condition,
       count(DISTINCT date) AS n_dates, count(*) AS n_site_days, avg(ratio) AS mean_ratio
FROM ratios JOIN {{weather_table}} USING (date)
WHERE temp_max + rain + snow IS NOT NULL
GROUP BY ALL
