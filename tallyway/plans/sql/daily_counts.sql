-- One measured count per site and date.
SELECT date, site_id, dir1, dir2, total FROM {{newest_days}} WHERE total <> 0
