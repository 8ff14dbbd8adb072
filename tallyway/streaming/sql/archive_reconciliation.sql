-- Published monthly values beside the means of the daily counts, over the records and the stored pages.
WITH all_days AS {{merged_daily_records}},
all_months AS {{merged_monthly_records}},
reconciled AS (WITH daily_records AS (FROM all_days), monthly_records AS (FROM all_months) FROM {{reconcile_monthly}}),
winning_days AS (
    WITH daily_records AS (FROM all_days)
    FROM {{dated_records}}
    QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY fetched_at DESC, record_id DESC) = 1
),
counted AS (
    SELECT site_id, strftime(date, '%Y-%m') AS year_month, day_type,
           count(*) AS n_days, count(response_id) AS n_added_days
    FROM winning_days JOIN {{calendar_table}} USING (date)
    WHERE total <> 0
    GROUP BY ALL
),
origins AS (
    SELECT site_id, printf('%04d-%02d', year, month) AS year_month,
           ['mon_fri', 'sat', 'sun_holiday'][day_code + 1] AS day_type, response_id AS monthly_response_id
    FROM all_months
    WHERE day_code BETWEEN 0 AND 2
    QUALIFY row_number() OVER (
        PARTITION BY site_id, year, month, day_code ORDER BY fetched_at DESC, record_id DESC) = 1
)
FROM reconciled JOIN counted USING (site_id, year_month, day_type) JOIN origins USING (site_id, year_month, day_type)
