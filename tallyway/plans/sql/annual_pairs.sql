-- The network's growth per year, with the number of pairs behind it.
SELECT basis, year, day_type, count(*) AS n_pairs,
       100 * avg(change) AS change_pct, 100 * sqrt(var_pop(change) / count(change)) AS change_se_pct
FROM {{monthly_comparison}}
GROUP BY ALL
