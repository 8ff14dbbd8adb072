-- Each site's yearly traffic, with every faulty or missing date estimated one by one.
WITH screened AS (SELECT *, year(date)::INT AS year FROM {{screened_days}}),
valid AS (FROM screened WHERE reason IS NULL),
continuous AS (SELECT site_id, year, avg(total) AS level FROM valid GROUP BY ALL HAVING count(*) >= 270),
factors AS (SELECT date, avg(total / level) AS factor FROM valid JOIN continuous USING (site_id, year) GROUP BY ALL),
levels AS (
    SELECT site_id, year, sum(total) / sum(factor) AS estimated_adt FROM valid JOIN factors USING (date) GROUP BY ALL
),
lives AS (SELECT site_id, min(date) AS opens, max(date) AS closes FROM screened GROUP BY ALL),
due AS (
    SELECT site_id, year, make_date(year, 1, 1) + days::INT AS date
    FROM (SELECT DISTINCT site_id, year FROM screened) JOIN lives USING (site_id), range(366) AS offsets(days)
    WHERE year(date) = year AND date BETWEEN opens AND closes
)
SELECT site_id, year,
       count(total) - count(reason) AS n_valid, count(reason) AS n_faulty, count(*) - count(total) AS n_missing,
       coalesce(sum(total) FILTER (reason IS NULL), 0)::BIGINT AS measured_total,
       measured_total + estimated_adt
           * coalesce(sum(coalesce(factor, 1)) FILTER (total IS NULL OR reason IS NOT NULL), 0) AS annual_total
FROM due
LEFT JOIN screened USING (site_id, year, date)
LEFT JOIN factors USING (date)
LEFT JOIN levels USING (site_id, year)
GROUP BY site_id, year, estimated_adt
