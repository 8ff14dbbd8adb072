-- What the daily CSV export holds.
SELECT year, month, day, site_id, dir1, dir2, total, rain, snow, temp_min, temp_max, temp_7, temp_19
FROM daily_records
