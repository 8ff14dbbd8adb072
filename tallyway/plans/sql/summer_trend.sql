-- The network's growth per year, April to September.
SELECT basis, year, day_type,
       100 * avg(change) AS change_pct, 100 * sqrt(var_pop(change) / count(change)) AS change_se_pct
FROM {{monthly_comparison}}
WHERE month BETWEEN 4 AND 9
GROUP BY ALL
