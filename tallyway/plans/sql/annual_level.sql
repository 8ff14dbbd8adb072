-- Each site's traffic per year.
SELECT year, day_type, site_id,
       avg(adt) AS adt_mean, sqrt(var_pop(adt) / count(*)) AS adt_se,
       weighted_avg(adt, n_days) AS adt_weighted
FROM {{monthly_counts}} JOIN {{day_counts}} USING (year, month, day_type)
GROUP BY ALL
