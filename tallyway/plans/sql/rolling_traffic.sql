-- Trailing means and running totals of each site's daily counts.
WITH days AS {{daily_counts}}
SELECT site_id, date, total,
       count(*) OVER last_7 AS n_7, avg(total) OVER last_7 AS mean_7,
       count(*) OVER last_365 AS n_365, avg(total) OVER last_365 AS mean_365,
       (sum(total) OVER (PARTITION BY site_id, year(date) ORDER BY date))::BIGINT AS year_to_date,
       total_52_weeks_ago
FROM days
LEFT JOIN (SELECT site_id, date + 364 AS date, total AS total_52_weeks_ago FROM days) USING (site_id, date)
WINDOW last_7 AS (PARTITION BY site_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_365 AS (PARTITION BY site_id ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING)
