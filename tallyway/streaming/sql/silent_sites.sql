-- The sites whose last positive count lags the network's by two weeks or more.
SELECT site_id, last_date, max(last_date) OVER () AS network_date,
       (network_date - last_date)::INT AS days_silent
FROM (SELECT site_id, max(date) AS last_date FROM {{dated_records}} WHERE total > 0 GROUP BY ALL)
QUALIFY days_silent >= 14
