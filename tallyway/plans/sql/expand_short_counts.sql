-- Each site's yearly level, corrected for how busy its counted dates were.
WITH days AS (SELECT *, year(date)::INT AS year FROM {{daily_counts}} WHERE total > 0),
continuous AS (SELECT site_id, year, avg(total) AS level FROM days GROUP BY ALL HAVING count(*) >= 270),
factors AS (SELECT date, avg(total / level) AS factor FROM days JOIN continuous USING (site_id, year) GROUP BY ALL)
SELECT site_id, year, count(*) AS n_days, avg(total) AS observed_mean,
       sum(total) FILTER (factor IS NOT NULL) / sum(factor) AS estimated_adt
FROM days LEFT JOIN factors USING (date)
GROUP BY ALL
