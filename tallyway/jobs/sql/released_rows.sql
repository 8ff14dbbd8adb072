-- The rows of the four tables of a release, each as its key and its values in text.
SELECT 'daily_counts' AS table_name, year(date)::INT AS year,
       concat_ws('|', date, site_id) AS row_key, [dir1, dir2, total]::VARCHAR AS row_values
FROM {{daily_counts}}
UNION ALL
SELECT 'weather_table', year(date)::INT, date::VARCHAR, [rain, snow, temp_min, temp_max, temp_7, temp_19]::VARCHAR
FROM {{weather_table}}
UNION ALL
SELECT 'monthly_counts', year, concat_ws('|', month, day_type, site_id), adt::VARCHAR
FROM {{monthly_counts}}
UNION ALL
SELECT 'monthly_comparison', year, concat_ws('|', basis, month, day_type, site_id), [adt, base_adt]::VARCHAR
FROM {{monthly_comparison}}
