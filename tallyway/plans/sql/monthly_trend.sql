-- The network's growth per month.
SELECT basis, year, month, day_type,
       100 * avg(change) AS change_pct, 200 * sqrt(var_pop(change) / count(change)) AS change_2se_pct
FROM {{monthly_comparison}}
GROUP BY ALL
