-- The errors of all short counts that could have been made at the continuous sites.
WITH days AS (
    SELECT site_id, date, total, avg(total) OVER site_year AS truth
    FROM {{daily_counts}}
    WHERE total > 0
    WINDOW site_year AS (PARTITION BY site_id, year(date))
    QUALIFY count(*) OVER site_year >= 270
),
factored AS (
    SELECT own.*, avg(other.total / other.truth) AS factor
    FROM days AS own JOIN days AS other ON other.date = own.date AND other.site_id <> own.site_id
    GROUP BY ALL
),
steps AS (SELECT n_days, unnest(range(n_days))::INT AS step FROM (VALUES (1), (7), (14), (28)) AS lengths(n_days)),
trials AS (
    SELECT site_id, n_days, date - step AS began, year(date) AS year,
           100 * (sum(total) / sum(factor) / any_value(truth) - 1) AS error
    FROM factored, steps
    GROUP BY ALL
    HAVING count(*) = n_days
),
ranked AS (
    SELECT *, 10 * count(*) OVER (alike ORDER BY abs(error)) >= 9 * count(*) OVER alike AS covers
    FROM trials
    WINDOW alike AS (PARTITION BY n_days, month(began))
)
SELECT n_days, month(began)::INT AS start_month, count(*) AS n_trials, count(DISTINCT site_id) AS n_sites,
       avg(error) AS bias_pct, avg(abs(error)) AS mean_abs_pct, min(abs(error)) FILTER (covers) AS p90_abs_pct
FROM ranked
GROUP BY ALL
