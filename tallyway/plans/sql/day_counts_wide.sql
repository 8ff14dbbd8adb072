-- Days per month, one column per day type.
SELECT year(date)::INT AS year, month(date)::INT AS month,
       count(*) FILTER (day_type = 'mon_fri') AS mon_fri,
       count(*) FILTER (day_type = 'sat') AS sat,
       count(*) FILTER (day_type = 'sun_holiday') AS sun_holiday,
       count(*) AS total_days
FROM {{calendar_table}}
GROUP BY ALL
