-- The annual trend under three sets of corrections; each variant shadows an input table.
WITH shifted AS (
    SELECT 0 AS record_id, year, month, site_id, adt,
           list_position(['mon_fri', 'sat', 'sun_holiday'], day_type) - 1 AS day_code,
           make_date(listed_year, listed_month, 1) AS fetched_at
    FROM {{shift_site_months}}
),
no_splits AS (SELECT * FROM site_splits WHERE false)
(WITH site_splits AS (FROM no_splits) SELECT 'none' AS variant, * FROM {{annual_pairs}})
UNION ALL
(SELECT 'splits', * FROM {{annual_pairs}})
UNION ALL
(WITH monthly_records AS (FROM shifted) SELECT 'splits_and_shifts', * FROM {{annual_pairs}})
