-- The monthly counts that differ once all series stand under their true months.
WITH shifted AS (
    SELECT 0 AS record_id, year, month, site_id, adt,
           list_position(['mon_fri', 'sat', 'sun_holiday'], day_type) - 1 AS day_code,
           make_date(listed_year, listed_month, 1) AS fetched_at
    FROM {{shift_site_months}}
),
listed AS (SELECT * EXCLUDE (adt), adt AS old_adt FROM {{monthly_counts}}),
corrected AS (WITH monthly_records AS (FROM shifted) FROM {{monthly_counts}}),
growth AS (
    WITH monthly_records AS (FROM shifted)
    SELECT site_id, year, month, day_type, change FROM {{monthly_comparison}} WHERE basis = 'prev_year'
)
SELECT site_id, year, month, day_type,
       CASE WHEN old_adt IS NULL THEN 'inserted' WHEN adt IS NULL THEN 'deleted' ELSE 'updated' END AS action,
       old_adt, adt, change AS prev_year_change
FROM listed
FULL JOIN corrected USING (site_id, year, month, day_type)
LEFT JOIN growth USING (site_id, year, month, day_type)
WHERE old_adt IS DISTINCT FROM adt
