-- Each site's weekday and month factors.
WITH days AS (
    SELECT * FROM {{typed_days}} WHERE total > 0 AND date NOT IN (SELECT date FROM {{holiday_table}})
),
slots(site_id, dimension, slot, n_days, mean_total) AS (
    SELECT site_id, 'weekday', weekday, count(*), avg(total) FROM days GROUP BY ALL
    UNION ALL
    SELECT site_id, 'month', month, count(*), avg(total) FROM days GROUP BY ALL
)
SELECT *, mean_total / avg(mean_total) OVER (PARTITION BY site_id, dimension) AS factor FROM slots
