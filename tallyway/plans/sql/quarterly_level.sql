-- Each site's traffic per uneven quarter.
SELECT year, (month // 4 + 1)::INT AS quarter, site_id, day_type,
       avg(adt) AS adt_mean, 2 * sqrt(var_pop(adt) / count(*)) AS adt_2se,
       weighted_avg(adt, n_days) AS adt_weighted
FROM {{monthly_counts}} JOIN {{day_counts}} USING (year, month, day_type)
GROUP BY ALL
