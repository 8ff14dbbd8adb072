-- The mean of the sites' growth per calendar quarter.
WITH site_quarters AS (
    SELECT basis, year, quarter(make_date(year, month, 1))::INT AS quarter, site_id, day_type,
           avg(adt) / nullif(avg(base_adt), 0) - 1 AS by_month,
           weighted_avg(adt, n_days) / nullif(weighted_avg(base_adt, base_n_days), 0) - 1 AS by_day
    FROM {{weighted_comparison}}
    WHERE basis = 'prev_year'
    GROUP BY ALL
)
SELECT basis, year, quarter, day_type,
       count(*) AS n_sites, 100 * avg(by_month) AS rel_month, 100 * avg(by_day) AS rel_day
FROM site_quarters
GROUP BY ALL
