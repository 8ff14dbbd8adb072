-- The weather site's readings.
SELECT date, rain, snow, temp_min, temp_max, temp_7, temp_19 FROM {{newest_days}} WHERE site_id = 'zirbelkai'
