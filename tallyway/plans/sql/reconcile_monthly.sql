-- Published monthly values beside the means of the daily counts.
SELECT site_id, printf('%04d-%02d', year, month) AS year_month, day_type,
       counted.adt AS computed_adt, published.adt, counted.adt - published.adt AS diff
FROM {{monthly_adt}} AS counted JOIN {{monthly_counts}} AS published USING (site_id, year, month, day_type)
ORDER BY site_id, year_month
