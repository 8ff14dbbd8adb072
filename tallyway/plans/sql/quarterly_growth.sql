-- The mean of the sites' growth per uneven quarter.
SELECT basis, year, quarter, day_type,
       avg(100 * (adt_mean / nullif(base_mean, 0) - 1)) AS rel_month,
       avg(100 * (adt_weighted / nullif(base_weighted, 0) - 1)) AS rel_day
FROM {{quarterly_comparison}}
GROUP BY ALL
ORDER BY ALL
