-- The network's growth per year, without May to August.
SELECT basis, year, day_type,
       100 * avg(change) AS change_pct, 100 * sqrt(var_pop(change) / count(change)) AS change_se_pct
FROM {{monthly_comparison}}
WHERE month NOT BETWEEN 5 AND 8
GROUP BY ALL
