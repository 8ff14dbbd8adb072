-- The number of rows in each control report.
SELECT 'reconcile_monthly' AS report, count(*) AS n_rows FROM {{reconcile_monthly}}
UNION ALL SELECT 'site_growth', count(*) FROM {{site_growth}}
UNION ALL SELECT 'month_snapshot', count(*) FROM {{month_snapshot}}
UNION ALL SELECT 'quarterly_growth', count(*) FROM {{quarterly_growth}}
UNION ALL SELECT 'annual_growth', count(*) FROM {{annual_growth}}
