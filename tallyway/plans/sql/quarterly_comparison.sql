-- Each site's uneven quarters beside the previous year's.
SELECT basis, year, (month // 4 + 1)::INT AS quarter, site_id, day_type,
       avg(adt) AS adt_mean, avg(base_adt) AS base_mean,
       avg(ratio) AS ratio_mean, 2 * sqrt(var_pop(ratio) / count(ratio)) AS ratio_2se,
       weighted_avg(adt, n_days) AS adt_weighted, weighted_avg(base_adt, base_n_days) AS base_weighted
FROM {{weighted_comparison}}
WHERE basis = 'prev_year'
GROUP BY ALL
