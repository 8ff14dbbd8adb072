-- The daily counts with the reason why each is faulty, or null.
WITH numbered AS (
    SELECT *, date - row_number() OVER (PARTITION BY site_id, total ORDER BY date)::INT AS run FROM {{daily_counts}}
),
runs AS (SELECT *, count(*) OVER (PARTITION BY site_id, total, run) AS run_days FROM numbered),
abnormal AS (SELECT site_id, date, median_total FROM {{flag_abnormal_days}})
SELECT date, site_id, dir1, dir2, total,
       CASE WHEN total < 0 THEN 'negative'
            WHEN total >= 20 AND run_days >= 4 THEN 'stuck'
            WHEN (dir1 = 0 AND dir2 >= 20) OR (dir2 = 0 AND dir1 >= 20) THEN 'one_sided'
            WHEN total > 3 * median_total THEN 'spike' END AS reason
FROM runs LEFT JOIN abnormal USING (site_id, date)
