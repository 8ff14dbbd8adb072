-- Each site's years beside both bases.
SELECT basis, year, site_id, day_type,
       avg(adt) AS adt_mean, sqrt(var_pop(adt) / count(*)) AS adt_se, avg(base_adt) AS base_mean,
       weighted_avg(adt, n_days) AS adt_weighted, weighted_avg(base_adt, base_n_days) AS base_weighted
FROM {{weighted_comparison}}
GROUP BY ALL
