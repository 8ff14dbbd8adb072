-- Days per month and day type, workdays included.
WITH days AS (SELECT year(date)::INT AS year, month(date)::INT AS month, day_type FROM {{calendar_table}})
SELECT year, month, day_type, count(*) AS n_days FROM days GROUP BY ALL
UNION ALL
SELECT year, month, 'workday', count(*) FROM days WHERE day_type IN ('mon_fri', 'sat') GROUP BY ALL
