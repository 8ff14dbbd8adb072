-- Runs of missing dates, found by listing every date of each site's span.
WITH days AS {{daily_counts}},
missing AS (
    SELECT site_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY site_id
    EXCEPT
    SELECT site_id, date FROM days
)
SELECT site_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS n_days
FROM (SELECT *, date - (row_number() OVER (PARTITION BY site_id ORDER BY date))::INT AS run FROM missing)
GROUP BY site_id, run
