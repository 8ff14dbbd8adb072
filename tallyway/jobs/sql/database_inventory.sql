-- The number of rows in each table and view of the database.
SELECT 'holiday_table' AS object_name, 'table' AS kind, count(*) AS n_rows FROM {{holiday_table}}
UNION ALL SELECT 'calendar_table', 'table', count(*) FROM {{calendar_table}}
UNION ALL SELECT 'daily_counts', 'table', count(*) FROM {{daily_counts}}
UNION ALL SELECT 'weather_table', 'table', count(*) FROM {{weather_table}}
UNION ALL SELECT 'monthly_counts', 'table', count(*) FROM {{monthly_counts}}
UNION ALL SELECT 'monthly_comparison', 'table', count(*) FROM {{monthly_comparison}}
UNION ALL SELECT 'sites', 'table', count(*) FROM sites
UNION ALL SELECT 'day_counts_wide', 'view', count(*) FROM {{day_counts_wide}}
UNION ALL SELECT 'day_counts', 'view', count(*) FROM {{day_counts}}
UNION ALL SELECT 'monthly_trend', 'view', count(*) FROM {{monthly_trend}}
UNION ALL SELECT 'quarterly_level', 'view', count(*) FROM {{quarterly_level}}
UNION ALL SELECT 'quarterly_comparison', 'view', count(*) FROM {{quarterly_comparison}}
UNION ALL SELECT 'quarterly_trend', 'view', count(*) FROM {{quarterly_trend}}
UNION ALL SELECT 'annual_level', 'view', count(*) FROM {{annual_level}}
UNION ALL SELECT 'annual_comparison', 'view', count(*) FROM {{annual_comparison}}
UNION ALL SELECT 'annual_trend', 'view', count(*) FROM {{annual_trend}}
UNION ALL SELECT 'summer_trend', 'view', count(*) FROM {{summer_trend}}
UNION ALL SELECT 'winter_trend', 'view', count(*) FROM {{winter_trend}}
